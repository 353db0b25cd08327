-- Latest valid payment state plus the de-duplicated rollup per subscriber.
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
