-- uses: degrees
SELECT *, rank / count(*) OVER () AS share_below
FROM (SELECT page, in_degree, rank() OVER (ORDER BY in_degree) - 1 AS rank FROM degrees)
