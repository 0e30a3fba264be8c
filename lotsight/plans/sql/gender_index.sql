-- Gender values by descending frequency, ties in code-point order, indexed from 0.
SELECT gender, n, CAST(row_number() OVER (ORDER BY n DESC, gender) - 1 AS INTEGER) AS gender_index
FROM (SELECT gender, count(*) AS n FROM user_index WHERE gender IS NOT NULL GROUP BY gender)
