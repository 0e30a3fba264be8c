-- The method with the smaller error per period type, city and game, over shared periods.
WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY period, lotterynum, cityid, gameid, method ORDER BY preds_time DESC, uuid DESC) AS nth
    FROM forecast_log
    WHERE method IN ('arima', 'mean') AND isfinite(forecast_amount) AND isfinite(true_amount) AND true_amount <> 0
),
pairs AS (
    SELECT a.period, a.cityid, a.gameid, (a.forecast_amount - a.true_amount) ^ 2 AS ea, (m.forecast_amount - m.true_amount) ^ 2 AS em
    FROM newest a JOIN newest m USING (period, lotterynum, cityid, gameid)
    WHERE a.method = 'arima' AND m.method = 'mean' AND a.nth = 1 AND m.nth = 1
)
SELECT period, cityid, gameid, count(*) AS n_periods, sqrt(avg(ea)) AS rmse_arima, sqrt(avg(em)) AS rmse_mean,
       CASE WHEN avg(ea) < avg(em) THEN 'arima' ELSE 'mean' END AS best_method
FROM pairs GROUP BY ALL
