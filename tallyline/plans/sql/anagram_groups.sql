-- uses: prose_tokens
SELECT *, row_number() OVER (ORDER BY n_distinct DESC, n_total DESC, signature)::INTEGER AS position
FROM (
    SELECT
        array_to_string(list_sort(regexp_extract_all(token, '.')), '') AS signature,
        count(DISTINCT token) AS n_distinct,
        count(*) AS n_total,
        list_sort(list(DISTINCT token)) AS words
    FROM prose_tokens
    GROUP BY 1
)
QUALIFY position <= 32
