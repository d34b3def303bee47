-- uses: book_words
SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word DESC)::INTEGER AS position
FROM (
    SELECT *, occurrences * ln((SELECT count(DISTINCT book_id) FROM book_words) / books) AS score
    FROM (
        SELECT book_id, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS books
        FROM book_words
        GROUP BY book_id, word
    )
)
QUALIFY position <= 10
