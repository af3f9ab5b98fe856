-- Deals and their amounts by asset class and state.
SELECT asset_class, transaction_state, count(*) AS deal_count, sum(amount) AS total_amount FROM deals GROUP BY ALL
