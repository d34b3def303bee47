-- uses: top_ten_pairs
SELECT pair, visits, position FROM top_ten_pairs
