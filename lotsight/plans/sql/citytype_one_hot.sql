-- City types by frequency with a one-hot vector that drops the last category.
WITH c AS (SELECT citytype, count(*) AS n FROM user_index WHERE citytype IS NOT NULL GROUP BY citytype),
i AS (SELECT citytype, n, CAST(row_number() OVER (ORDER BY n DESC, citytype) - 1 AS INTEGER) AS citytype_index,
             count(*) OVER () AS k FROM c)
SELECT citytype, n, citytype_index,
       CAST(list_transform(range(0, k - 1), lambda j: CASE WHEN j = citytype_index THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS citytype_vec
FROM i
