-- Valid sales reports, one per sale_id, with trimmed draw number and province name.
SELECT DISTINCT sale_id, provinceid, regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS provincename, cityid, cityname,
       terminal_id, gameid, gamename, regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS saledrawnumber, saletime,
       drawsaleamount, loadtime
FROM draw_sales
WHERE sale_id IS NOT NULL AND cityid IS NOT NULL AND gameid IS NOT NULL AND saledrawnumber IS NOT NULL
  AND saletime IS NOT NULL AND drawsaleamount IS NOT NULL
  AND regexp_full_match(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[0-9]{7}')
