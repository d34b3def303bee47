SELECT
    line_id,
    delivered_at,
    n[1] AS post_type,
    n[2] AS post_id,
    n[3] AS accepted_answer_id,
    n[4] AS parent_id,
    n[5] AS score,
    f[6] AS tag
FROM (
    SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?\d{1,18}') THEN TRY_CAST(x AS BIGINT) END FOR x IN f[1:5]] AS n
    FROM (SELECT *, string_split(line, ',') AS f FROM post_lines)
)
WHERE len(f) >= 6
    AND n[1] IS NOT NULL
    AND n[2] IS NOT NULL
    AND (n[3] IS NOT NULL OR f[3] = '')
    AND (n[4] IS NOT NULL OR f[4] = '' AND n[1] <> 2)
