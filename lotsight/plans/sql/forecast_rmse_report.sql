-- RMSE of logged forecasts against recorded actuals per period, method and forecast day.
SELECT period, method, CAST(substr(preds_time, 1, 10) AS DATE) AS pred_day, count(*) AS n,
       sqrt(avg(power(forecast_amount - true_amount, 2))) AS rmse
FROM forecast_log
WHERE true_amount IS NOT NULL AND forecast_amount IS NOT NULL AND NOT (CAST(forecast_amount AS VARCHAR) ILIKE '%nan%') AND isfinite(forecast_amount)
GROUP BY ALL
