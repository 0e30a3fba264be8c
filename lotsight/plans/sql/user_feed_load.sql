-- Valid export lines parsed into typed users, each distinct cleaned line kept at its first position.
WITH c AS (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean FROM user_feed),
p AS (SELECT *, string_split(clean, ',') AS f FROM c),
v AS (SELECT * FROM p WHERE len(f) = 13 AND regexp_replace(f[1], '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') <> ''),
k AS (SELECT clean, arg_min(file_name, (file_name, line_no)) AS file_name, min((file_name, line_no)) AS pos, any_value(f) AS f FROM v GROUP BY clean),
t AS (SELECT file_name, pos[2] AS line_no, list_transform(f, lambda x: nullif(regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '')) AS g FROM k)
SELECT file_name, line_no, md5(concat_ws(chr(1), file_name, CAST(line_no AS VARCHAR))) AS uuid,
       g[1] AS account, g[2] AS tel, g[3] AS name, g[4] AS userid, g[5] AS provinceid, g[6] AS provincename,
       g[7] AS cityname, g[8] AS provincename2, g[9] AS cityname2, try_strptime(g[10], '%Y-%m-%d %H:%M:%S') AS register_time,
       g[11] AS gender, g[12] AS citytype,
       CASE WHEN regexp_full_match(g[13], '[0-9]{4}') THEN CAST(g[13] AS INTEGER) END AS birth_year
FROM t
