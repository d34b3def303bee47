-- uses: top_five_words
SELECT word, occurrences, position FROM top_five_words
