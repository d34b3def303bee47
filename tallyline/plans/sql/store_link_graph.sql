-- uses: degrees, edges, neighbours
SELECT
    *,
    (SELECT count(*) FROM edges WHERE dst = page) AS sources,
    (SELECT count(*) FROM edges WHERE src = page) AS targets,
    (SELECT count(*) FROM neighbours WHERE src = page) AS neighbours
FROM degrees
