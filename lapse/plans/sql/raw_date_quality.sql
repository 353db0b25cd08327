-- Missing, invalid and range of each raw date column.
SELECT 'members' AS table_name, 'registration_init_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE registration_init_time IS NULL) AS null_count,
       count(*) FILTER (WHERE registration_init_time IS NOT NULL AND (CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END) IS NULL) AS invalid_count,
       min(CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END) AS min_date, max(CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END) AS max_date
FROM members
UNION ALL
SELECT 'transactions' AS table_name, 'transaction_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS null_count,
       count(*) FILTER (WHERE transaction_date IS NOT NULL AND (CASE WHEN transaction_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END) IS NULL) AS invalid_count,
       min(CASE WHEN transaction_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END) AS min_date, max(CASE WHEN transaction_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END) AS max_date
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'membership_expire_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE membership_expire_date IS NULL) AS null_count,
       count(*) FILTER (WHERE membership_expire_date IS NOT NULL AND (CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END) IS NULL) AS invalid_count,
       min(CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END) AS min_date, max(CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END) AS max_date
FROM transactions
UNION ALL
SELECT 'user_logs' AS table_name, 'date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL) AS null_count,
       count(*) FILTER (WHERE date IS NOT NULL AND (CASE WHEN date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END) IS NULL) AS invalid_count,
       min(CASE WHEN date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END) AS min_date, max(CASE WHEN date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END) AS max_date
FROM user_logs
