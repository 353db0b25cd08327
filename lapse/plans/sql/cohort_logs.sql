-- Log rows of labelled subscribers, unchanged.
SELECT * FROM user_logs WHERE msno IN (SELECT msno FROM churn_labels)
