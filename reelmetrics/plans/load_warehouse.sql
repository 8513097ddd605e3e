-- uses curated tables
SELECT table_name, outcome, CAST(sum(copies) AS BIGINT) AS rows FROM load_outcomes GROUP BY ALL
