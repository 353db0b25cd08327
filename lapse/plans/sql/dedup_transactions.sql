-- One valid payment per subscriber and day: the highest line_no.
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
