-- uses: edges, members
SELECT
    a.dst AS page,
    b.dst AS related_page,
    count(*) AS shared_sources,
    row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst DESC)::INTEGER AS position
FROM edges AS a
JOIN edges AS b ON a.src = b.src AND a.dst <> b.dst
WHERE a.dst IN (SELECT page FROM members)
GROUP BY a.dst, b.dst
QUALIFY position <= 10
