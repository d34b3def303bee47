-- uses: prose_tokens
SELECT token, count(*) AS occurrences, count(DISTINCT book_id) AS books FROM prose_tokens GROUP BY token
