CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/database';

INSERT OVERWRITE DIRECTORY '{version}' USING parquet
SELECT asset_class, transaction_state, count(*) AS deal_count, sum(amount) AS total_amount FROM {deals} GROUP BY asset_class, transaction_state;

CREATE TABLE IF NOT EXISTS {database}.deal_overview (asset_class STRING, transaction_state STRING, deal_count BIGINT, total_amount DOUBLE)
USING parquet LOCATION '{version}';

ALTER TABLE {database}.deal_overview SET LOCATION '{version}';

REFRESH TABLE {database}.deal_overview;
