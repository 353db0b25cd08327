-- Clipped seconds since the recent start.
WITH c AS (
WITH l AS (
  SELECT * REPLACE (CASE WHEN date BETWEEN 10000000 AND 99999999
                         THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date)
  FROM user_logs
)
SELECT msno, date, num_25, num_50, num_75, num_985, num_100, num_unq,
       CASE WHEN total_secs < 0 THEN 0.0 WHEN total_secs > 86400 THEN 86400.0 ELSE total_secs END AS total_secs
FROM l WHERE date >= DATE '2016-12-01'
)
SELECT msno, sum(COALESCE(total_secs, 0.0)) AS recent_total_secs
FROM c WHERE date >= DATE '2017-03-01' GROUP BY msno
