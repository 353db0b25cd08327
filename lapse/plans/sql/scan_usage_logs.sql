-- The listening log with a typed date.
SELECT msno,
       CASE WHEN date BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
       num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
FROM user_logs
