-- Latest draw number, last sale day and report count per game.
SELECT gameid,
       max(TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER)) AS latest_draw,
       max(saletime) AS last_sale_day, count(DISTINCT sale_id) AS n_sales
FROM draw_sales WHERE gameid IS NOT NULL GROUP BY gameid
