-- Log loss and exact ROC AUC within each age group.
WITH RECURSIVE f AS (
WITH mf AS (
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
), tf AS (
WITH v AS (
WITH t AS (
  SELECT * REPLACE (
    CASE WHEN transaction_date BETWEEN 10000000 AND 99999999
         THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS transaction_date,
    CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999
         THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END AS membership_expire_date)
  FROM transactions
)
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       transaction_date, membership_expire_date, is_cancel, line_no
FROM t
WHERE transaction_date IS NOT NULL AND membership_expire_date IS NOT NULL
  AND transaction_date <= membership_expire_date

),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msno, transaction_date ORDER BY line_no DESC) AS rn FROM v
)
, kept AS (SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, transaction_date, membership_expire_date, is_cancel, line_no FROM ranked WHERE rn = 1)
, last AS (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY transaction_date DESC) AS rk FROM kept
), roll AS (
  SELECT msno, CAST(COALESCE(sum(is_cancel), 0) AS BIGINT) AS cancel_count,
         avg(is_auto_renew) AS avg_auto_renew_rate, avg(actual_amount_paid) AS avg_paid,
         CAST(COALESCE(sum(actual_amount_paid), 0) AS BIGINT) AS total_paid,
         count(*) AS trans_count, min(transaction_date) AS first_date
  FROM kept GROUP BY msno
)
SELECT l.msno, l.is_auto_renew AS last_is_auto_renew, l.is_cancel AS last_is_cancel,
       l.payment_plan_days AS last_payment_plan_days, l.actual_amount_paid AS last_actual_amount_paid,
       CASE WHEN l.plan_list_price - l.actual_amount_paid > 0 THEN 1 ELSE 0 END AS last_has_discount,
       r.cancel_count, r.avg_auto_renew_rate, r.avg_paid, r.total_paid, r.trans_count,
       CAST(datediff('day', r.first_date, DATE '2017-03-31') AS INTEGER) AS trans_tenure_days
FROM last l JOIN roll r USING (msno) WHERE l.rk = 1
), uf AS (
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
)
SELECT l.msno, l.is_churn, COALESCE(city, 0) AS city, COALESCE(bd, 0) AS bd, mf.gender, COALESCE(registered_via, 0) AS registered_via,
       mf.registration_init_time, COALESCE(tenure_days, 0) AS tenure_days, mf.age_group,
       COALESCE(last_is_auto_renew, 0) AS last_is_auto_renew, COALESCE(last_is_cancel, 0) AS last_is_cancel, COALESCE(last_payment_plan_days, 0) AS last_payment_plan_days,
       COALESCE(last_actual_amount_paid, 0) AS last_actual_amount_paid, COALESCE(last_has_discount, 0) AS last_has_discount, COALESCE(cancel_count, 0) AS cancel_count,
       COALESCE(avg_auto_renew_rate, 0) AS avg_auto_renew_rate, COALESCE(avg_paid, 0) AS avg_paid, COALESCE(total_paid, 0) AS total_paid, COALESCE(trans_count, 0) AS trans_count,
       COALESCE(trans_tenure_days, 0) AS trans_tenure_days, COALESCE(num_25_sum, 0) AS num_25_sum, COALESCE(num_50_sum, 0) AS num_50_sum, COALESCE(num_75_sum, 0) AS num_75_sum,
       COALESCE(num_985_sum, 0) AS num_985_sum, COALESCE(num_100_sum, 0) AS num_100_sum, COALESCE(num_unq_sum, 0) AS num_unq_sum, COALESCE(total_secs_sum, 0) AS total_secs_sum,
       COALESCE(recent_total_secs, 0) AS recent_total_secs, COALESCE(recent_secs_ratio, 0) AS recent_secs_ratio
FROM churn_labels l
LEFT JOIN mf USING (msno)
LEFT JOIN tf USING (msno)
LEFT JOIN uf USING (msno)
), vals AS (
  UNPIVOT (SELECT msno, CAST(COLUMNS(* EXCLUDE (msno, gender, registration_init_time, age_group)) AS DOUBLE) FROM f)
  ON COLUMNS(* EXCLUDE (msno)) INTO NAME feature VALUE value
), nodes AS (
  SELECT DISTINCT * FROM model_trees
), walk AS (
  SELECT f.msno, t.tree_id, 0 AS node_id FROM f CROSS JOIN (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.msno, w.tree_id,
         CASE WHEN COALESCE(v.value, 0) <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN vals v ON v.msno = w.msno AND v.feature = n.feature
  WHERE n.feature IS NOT NULL
), margin AS (
  SELECT w.msno, list_sum(list(n.leaf_value ORDER BY w.tree_id)) AS m
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.msno
), s AS (
  SELECT f.msno, f.is_churn AS y, f.age_group, 1.0 / (1.0 + exp(-m.m)) AS p FROM f JOIN margin m USING (msno)
)
, g AS (SELECT COALESCE(age_group, 'unknown') AS age_group, y, p FROM s),
pairs AS (
  SELECT a.age_group, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS u
  FROM g a JOIN g b ON a.age_group = b.age_group AND a.y = 1 AND b.y = 0 GROUP BY a.age_group
)
SELECT g.age_group, count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives, avg(-(y * ln(LEAST(GREATEST(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16)) + (1 - y) * ln(1 - LEAST(GREATEST(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16)))) AS log_loss,
       CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN any_value(pairs.u) / (sum(y) * sum(1 - y)) END AS roc_auc
FROM g LEFT JOIN pairs USING (age_group) GROUP BY g.age_group
