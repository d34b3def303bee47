-- uses: degrees
SELECT page, in_degree, row_number() OVER (ORDER BY in_degree, page)::INTEGER AS position
FROM (SELECT * FROM degrees ORDER BY in_degree DESC, page DESC LIMIT 5)
