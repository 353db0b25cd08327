WITH typed AS (
    SELECT msno, line_no, is_cancel, CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
           CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS expire_date
    FROM transactions
    WHERE transaction_date BETWEEN 10000000 AND 99999999 AND membership_expire_date BETWEEN 10000000 AND 99999999
), kept AS (
    SELECT * FROM typed WHERE day <= expire_date
    QUALIFY row_number() OVER (PARTITION BY msno, day ORDER BY line_no DESC) = 1
), snapshots AS (
    SELECT unnest([DATE '2016-11-30', DATE '2016-12-31', DATE '2017-01-31', DATE '2017-02-28']) AS snapshot_date
), latest AS (
    SELECT snapshot_date, msno, expire_date FROM snapshots JOIN kept ON day <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, msno ORDER BY day DESC) = 1
)
SELECT snapshot_date, msno, expire_date,
       CASE WHEN EXISTS (SELECT 1 FROM kept k WHERE k.msno = l.msno AND k.is_cancel = 0 AND k.day > l.snapshot_date
                         AND k.day <= l.expire_date + 30) THEN 0 ELSE 1 END AS is_churn
FROM latest l
WHERE date_trunc('month', expire_date) = date_trunc('month', snapshot_date) + INTERVAL 1 MONTH
