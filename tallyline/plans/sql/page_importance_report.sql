-- uses: ranks
SELECT page, title, in_degree, rank
FROM degrees
JOIN ranks USING (page)
LEFT JOIN (
    SELECT TRY_CAST(t.page AS BIGINT) AS page, min(line) AS title
    FROM title_lines AS t
    WHERE regexp_full_match(t.page, '[+-]?\d{1,18}')
    GROUP BY 1
) USING (page)
