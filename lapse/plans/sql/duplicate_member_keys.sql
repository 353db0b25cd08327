-- Subscribers with more than one profile row.
SELECT msno, count(*) AS member_rows, msno IN (SELECT msno FROM churn_labels) AS is_labelled
FROM members GROUP BY msno HAVING count(*) > 1
