-- Listening volume per day.
SELECT CASE WHEN date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date, count(*) AS rows, count(DISTINCT msno) AS subscribers,
       sum(COALESCE(CASE WHEN total_secs < 0 THEN 0.0 WHEN total_secs > 86400 THEN 86400.0 ELSE total_secs END, 0.0)) AS total_secs,
       CAST(COALESCE(sum(num_100), 0) AS BIGINT) AS songs_completed
FROM user_logs GROUP BY 1
