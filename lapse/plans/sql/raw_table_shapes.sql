-- Row and column counts of the raw tables and the full feature table.
SELECT 'churn_labels' AS table_name, (SELECT count(*) FROM churn_labels) AS row_count, 2 AS column_count
UNION ALL SELECT 'members', (SELECT count(*) FROM members), 6
UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions), 10
UNION ALL SELECT 'user_logs', (SELECT count(*) FROM user_logs), 9
UNION ALL SELECT 'features', (SELECT count(*) FROM churn_labels), 29
