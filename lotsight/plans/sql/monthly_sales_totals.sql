-- Totals per city, game and calendar month with the number of selling days.
WITH r AS (SELECT DISTINCT * FROM draw_sales WHERE cityid IS NOT NULL)
SELECT cityid, gameid,
       CAST(year(saletime) * 1000 + month(saletime) AS INTEGER) AS month_id,
       CAST(date_trunc('month', saletime) AS DATE) AS month_start,
       CAST(sum(drawsaleamount) AS DECIMAL(28,2)) AS total,
       count(DISTINCT saletime) AS n_days, count(*) AS n_sales
FROM r GROUP BY ALL
