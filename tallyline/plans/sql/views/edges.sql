-- uses: links
SELECT DISTINCT src, dst FROM links
