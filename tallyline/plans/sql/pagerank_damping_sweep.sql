-- uses: degrees, links
WITH RECURSIVE
    pages AS (SELECT *, 1 / (SELECT count(*) FROM degrees WHERE declared) AS share FROM degrees),
    swept (step, percent, page, rank) AS (
        SELECT 0, unnest([50, 80, 100]), page, share * declared::INTEGER FROM pages
        UNION ALL
        SELECT step + 1, percent, page, (1 - percent / 100) * share + percent / 100 * coalesce(inflow, 0)
        FROM swept
        JOIN pages USING (page)
        LEFT JOIN (
            SELECT percent, dst AS page, sum(rank / out_degree) AS inflow
            FROM swept JOIN degrees USING (page) JOIN links ON src = swept.page
            GROUP BY percent, dst
        ) USING (percent, page)
        WHERE step < 10
    )
SELECT page, percent AS damping_percent, rank FROM swept WHERE step = 10
