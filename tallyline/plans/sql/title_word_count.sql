-- uses: title_counts
SELECT word, occurrences FROM title_counts
