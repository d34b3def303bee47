-- uses: edges
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM edges QUALIFY size >= 5)
SELECT a.src AS page_a, b.src AS page_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a
JOIN sized AS b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
