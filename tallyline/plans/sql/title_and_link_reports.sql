-- uses: top_five_stats, top_five_pages, members
SELECT 'title_word_count' AS report, row_number() OVER (ORDER BY word) AS line_no, word || chr(9) || occurrences AS line
FROM title_counts
UNION ALL
SELECT 'top_title_words', position, word || chr(9) || occurrences FROM top_five_words
UNION ALL
SELECT
    'top_title_word_stats',
    unnest([1, 2, 3, 4, 5]),
    unnest(['Mean', 'Sum', 'Min', 'Max', 'Var'])
        || chr(9) || unnest([count_mean, count_sum, count_min, count_max, count_var])
FROM top_five_stats
UNION ALL
SELECT 'orphan_pages', row_number() OVER (ORDER BY page), page::VARCHAR FROM degrees WHERE in_degree = 0
UNION ALL
SELECT 'top_linked_pages', position, page || chr(9) || in_degree FROM top_five_pages
UNION ALL
SELECT 'league_rank', row_number() OVER (ORDER BY in_degree, page), page || chr(9) || rank FROM members
