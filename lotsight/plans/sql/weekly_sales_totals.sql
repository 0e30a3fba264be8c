-- Totals per city, game and ISO week with the week's Monday and Sunday.
WITH r AS (SELECT DISTINCT * FROM draw_sales WHERE cityid IS NOT NULL)
SELECT cityid, gameid,
       CAST(isoyear(saletime) * 1000 + week(saletime) AS INTEGER) AS week_id,
       CAST(date_trunc('week', saletime) AS DATE) AS week_start,
       CAST(date_trunc('week', saletime) + INTERVAL 6 DAY AS DATE) AS week_end,
       CAST(sum(drawsaleamount) AS DECIMAL(28,2)) AS total, count(*) AS n_sales
FROM r GROUP BY ALL
