-- uses: top_five_pages
SELECT page, in_degree, position FROM top_five_pages
