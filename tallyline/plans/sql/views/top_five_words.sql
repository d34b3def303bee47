-- uses: title_counts
SELECT *, row_number() OVER (ORDER BY occurrences, word)::INTEGER AS position
FROM (SELECT * FROM title_counts ORDER BY occurrences DESC, word DESC LIMIT 5)
