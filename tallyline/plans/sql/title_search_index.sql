-- uses: title_words, degrees
SELECT word, count(*) AS page_count, list(page ORDER BY coalesce(in_degree, 0) DESC, page DESC)[1:10] AS top_pages
FROM (
    SELECT DISTINCT word, TRY_CAST(t.page AS BIGINT) AS page
    FROM title_words AS t
    WHERE regexp_full_match(t.page, '[+-]?\d{1,18}')
)
LEFT JOIN degrees USING (page)
GROUP BY word
