-- uses: degrees, edges
WITH RECURSIVE removed (page, removed_in) USING KEY (page) AS (
    SELECT page, 1 FROM degrees WHERE out_degree = 0
    UNION ALL
    SELECT src, max(gone.removed_in) + 1
    FROM edges
    LEFT JOIN recurring.removed AS gone ON gone.page = dst
    WHERE src IN (SELECT src FROM edges JOIN removed ON page = dst)
    GROUP BY src
    HAVING count(gone.page) = count(*)
)
SELECT page, removed_in FROM removed
