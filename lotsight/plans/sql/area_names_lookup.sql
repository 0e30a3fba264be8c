-- Per city, each name column from the city's smallest sale_id where it is set, else ''.
SELECT cityid,
       coalesce(arg_min(provinceid, sale_id) FILTER (WHERE provinceid IS NOT NULL), '') AS provinceid,
       coalesce(arg_min(regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), sale_id)
                FILTER (WHERE provincename IS NOT NULL), '') AS provincename,
       coalesce(arg_min(cityname, sale_id) FILTER (WHERE cityname IS NOT NULL), '') AS cityname
FROM draw_sales WHERE cityid IS NOT NULL GROUP BY cityid
