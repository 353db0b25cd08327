-- Cleaned member profiles.
WITH m AS (
  SELECT *,
         CASE WHEN bd > 100 THEN 100 WHEN bd > 0 THEN bd END AS b,
         CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999
              THEN CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END AS rd
  FROM members
)
SELECT msno, city, CAST(b AS INTEGER) AS bd, COALESCE(gender, 'unknown') AS gender, registered_via,
       rd AS registration_init_time,
       CAST(datediff('day', rd, DATE '2017-03-31') AS INTEGER) AS tenure_days,
       CASE WHEN b IS NULL THEN NULL WHEN b <= 18 THEN '0-18' WHEN b <= 35 THEN '19-35'
            WHEN b <= 50 THEN '36-50' ELSE '51+' END AS age_group
FROM m
