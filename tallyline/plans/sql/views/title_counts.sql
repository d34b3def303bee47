-- uses: title_words
SELECT word, count(*) AS occurrences FROM title_words GROUP BY word
