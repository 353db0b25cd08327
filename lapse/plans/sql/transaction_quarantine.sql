-- Payment rows the feature job ignores, with the first failing reason.
WITH t AS (
  SELECT line_no, msno, CASE WHEN transaction_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS td, CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END AS ed FROM transactions
), r AS (
  SELECT *, CASE WHEN td IS NULL THEN 'bad_transaction_date' WHEN ed IS NULL THEN 'bad_expire_date'
                 WHEN ed < td THEN 'expires_before_transaction' END AS reason,
         row_number() OVER (PARTITION BY msno, td, (td IS NOT NULL AND ed IS NOT NULL AND td <= ed)
                            ORDER BY line_no DESC) AS rn
  FROM t
)
SELECT line_no, msno, COALESCE(reason, 'superseded') AS reason
FROM r WHERE reason IS NOT NULL OR rn > 1
