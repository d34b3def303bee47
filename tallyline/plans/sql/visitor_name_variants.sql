-- uses: visits
WITH names AS (
    SELECT lower(trim(v.first_name, ' ')) AS first_name, lower(trim(last_name, ' ')) AS name, count(*) AS lines
    FROM visits AS v
    GROUP BY ALL
)
SELECT first_name, a.name AS last_a, b.name AS last_b, a.lines AS lines_a, b.lines AS lines_b
FROM names AS a
JOIN names AS b USING (first_name)
WHERE first_name <> ''
    AND least(length(a.name), length(b.name)) >= 4
    AND a.name < b.name
    AND list_bool_or([
        left(a.name, i) = left(b.name, i) AND (
            substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
            OR substr(a.name, i + 1) = substr(b.name, i + 2)
        )
        FOR i IN range(length(a.name) + 1)
    ])
