-- uses: degrees
SELECT page, in_degree, rank() OVER (ORDER BY in_degree) - 1 AS rank
FROM degrees
WHERE page IN (
    SELECT TRY_CAST(regexp_extract(line, '^[\x00-\x20]*([+-]?\d{1,18})[\x00-\x20]*$', 1) AS BIGINT) FROM league_lines
)
