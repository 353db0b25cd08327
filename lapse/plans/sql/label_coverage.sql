-- Labelled subscribers with and without rows in each source.
WITH kept AS (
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
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, transaction_date, membership_expire_date, is_cancel, line_no FROM ranked WHERE rn = 1
), f AS (
  SELECT l.msno, l.is_churn,
         l.msno IN (SELECT msno FROM members) AS m,
         l.msno IN (SELECT msno FROM kept) AS t,
         l.msno IN (SELECT msno FROM user_logs WHERE (CASE WHEN date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END) >= DATE '2016-12-01') AS u
  FROM churn_labels l
)
SELECT 'members' AS source, count(*) AS labelled, count(*) FILTER (WHERE m) AS covered,
       count(*) FILTER (WHERE NOT m) AS missing, count(*) FILTER (WHERE NOT m AND is_churn = 1) AS missing_churners FROM f
UNION ALL
SELECT 'transactions', count(*), count(*) FILTER (WHERE t), count(*) FILTER (WHERE NOT t),
       count(*) FILTER (WHERE NOT t AND is_churn = 1) FROM f
UNION ALL
SELECT 'user_logs', count(*), count(*) FILTER (WHERE u), count(*) FILTER (WHERE NOT u),
       count(*) FILTER (WHERE NOT u AND is_churn = 1) FROM f
