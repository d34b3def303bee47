-- uses: title_words, book_words
SELECT
    array_to_string(list_sort(regexp_extract_all(word, '.')), '') AS signature,
    list(word ORDER BY word) AS words,
    sum(titles)::BIGINT AS in_titles,
    sum(uses - titles)::BIGINT AS in_books,
    first(word ORDER BY uses DESC, word DESC) AS commonest
FROM (
    SELECT word, count(*) AS uses, sum(in_title) AS titles
    FROM (SELECT word, 1 AS in_title FROM title_words UNION ALL SELECT word, 0 FROM book_words)
    GROUP BY word
)
GROUP BY 1
HAVING count(*) >= 2
