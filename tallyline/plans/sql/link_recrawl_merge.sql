-- uses: link_lists
WITH
    holding AS (
        SELECT * FROM link_lists
        QUALIFY row_number() OVER (PARTITION BY page ORDER BY delivered_at DESC, line_id DESC) = 1
    ),
    inbound AS (SELECT page, count(*) AS n FROM (SELECT unnest(targets) AS page FROM holding) GROUP BY page)
SELECT page, coalesce(n, 0) AS in_degree, coalesce(len(targets), 0) AS out_degree, line_id
FROM holding
FULL JOIN inbound USING (page)
