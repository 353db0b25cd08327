SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS log_date, model_version, count(*) AS predictions,
       avg(probability) AS mean_probability, avg(CASE WHEN prediction = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS predicted_churn_share
FROM prediction_log
GROUP BY ALL
