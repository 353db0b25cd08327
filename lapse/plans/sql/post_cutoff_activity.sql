-- Used rows of labelled subscribers dated after the cutoff.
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
), lg AS (
  SELECT msno, CASE WHEN date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS d FROM user_logs
)
SELECT 'transactions' AS source, count(*) AS used_rows,
       count(*) FILTER (WHERE transaction_date > DATE '2017-03-31') AS after_cutoff_rows,
       count(DISTINCT msno) FILTER (WHERE transaction_date > DATE '2017-03-31') AS subscribers_affected
FROM kept WHERE msno IN (SELECT msno FROM churn_labels)
UNION ALL
SELECT 'user_logs', count(*), count(*) FILTER (WHERE d > DATE '2017-03-31'),
       count(DISTINCT msno) FILTER (WHERE d > DATE '2017-03-31')
FROM lg WHERE d >= DATE '2016-12-01' AND msno IN (SELECT msno FROM churn_labels)
