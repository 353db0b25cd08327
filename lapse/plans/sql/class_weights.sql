-- Balancing weights per class.
WITH c AS (SELECT is_churn, count(*) AS rows FROM churn_labels GROUP BY is_churn)
SELECT is_churn, rows, CAST(max(rows) OVER () AS DOUBLE) / rows AS weight FROM c
