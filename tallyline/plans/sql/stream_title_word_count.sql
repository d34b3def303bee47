-- uses: title_words
SELECT word, count(*) AS occurrences, count(DISTINCT title_no) AS titles FROM title_words GROUP BY word
