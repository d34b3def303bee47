-- uses: degrees, edges
WITH RECURSIVE
    leaking (page) AS (
        SELECT page FROM degrees WHERE out_degree = 0 UNION SELECT src FROM leaking JOIN edges ON dst = page
    ),
    paths (page, reached) AS (
        SELECT page, page FROM degrees WHERE page NOT IN (SELECT page FROM leaking)
        UNION
        SELECT page, dst FROM paths JOIN edges ON src = reached
    ),
    trapped AS (
        SELECT there.page, min(there.reached) AS trap_id, count(*) AS trap_size
        FROM paths AS there
        LEFT JOIN paths AS back ON back.page = there.reached AND back.reached = there.page
        GROUP BY there.page
        HAVING count(back.page) = count(*)
    ),
    entries AS (
        SELECT trap_id AS entered FROM edges JOIN trapped ON page = dst WHERE src NOT IN (SELECT page FROM trapped)
    )
SELECT *, (SELECT count(*) FROM entries WHERE entered = trap_id) AS entry_links FROM trapped
