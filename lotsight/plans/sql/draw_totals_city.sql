-- Total sales per city, game and trimmed draw number, each report once.
WITH r AS (SELECT DISTINCT * FROM draw_sales)
SELECT cityid, gameid,
       regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS drawnumber,
       CAST(sum(drawsaleamount) AS DECIMAL(28,2)) AS total, count(*) AS n_sales
FROM r WHERE cityid IS NOT NULL AND saledrawnumber IS NOT NULL
GROUP BY ALL
