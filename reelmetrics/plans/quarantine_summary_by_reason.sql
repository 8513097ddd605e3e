-- uses curated tables
SELECT table_name, outcome AS reason, value, CAST(sum(copies) AS BIGINT) AS rows
FROM load_outcomes WHERE outcome <> 'loaded' GROUP BY ALL
