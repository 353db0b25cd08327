-- Usage features per labelled subscriber with kept log rows.
WITH c AS (
WITH l AS (
  SELECT * REPLACE (CASE WHEN date BETWEEN 10000000 AND 99999999
                         THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date)
  FROM user_logs
)
SELECT msno, date, num_25, num_50, num_75, num_985, num_100, num_unq,
       CASE WHEN total_secs < 0 THEN 0.0 WHEN total_secs > 86400 THEN 86400.0 ELSE total_secs END AS total_secs
FROM l WHERE date >= DATE '2016-12-01'
), a AS (
SELECT msno, CAST(COALESCE(sum(num_25), 0) AS BIGINT) AS num_25_sum,
       CAST(COALESCE(sum(num_50), 0) AS BIGINT) AS num_50_sum,
       CAST(COALESCE(sum(num_75), 0) AS BIGINT) AS num_75_sum,
       CAST(COALESCE(sum(num_985), 0) AS BIGINT) AS num_985_sum,
       CAST(COALESCE(sum(num_100), 0) AS BIGINT) AS num_100_sum,
       CAST(COALESCE(sum(num_unq), 0) AS BIGINT) AS num_unq_sum,
       COALESCE(sum(COALESCE(total_secs, 0.0)), 0.0) AS total_secs_sum,
       COALESCE(sum(CASE WHEN date >= DATE '2017-03-01' THEN COALESCE(total_secs, 0.0) ELSE 0.0 END), 0.0) AS recent_total_secs
  FROM c WHERE msno IN (SELECT msno FROM churn_labels) GROUP BY msno
)
SELECT *, CASE WHEN total_secs_sum = 0 THEN 0.0 ELSE recent_total_secs / total_secs_sum END AS recent_secs_ratio
FROM a
