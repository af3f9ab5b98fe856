-- Bureau account rows with exact duplicates removed.
SELECT DISTINCT * FROM bureau_accounts
