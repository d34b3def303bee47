-- uses: named_lists
WITH RECURSIVE
    named_links AS (SELECT page AS src, unnest(targets) AS dst FROM named_lists),
    weighted AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM named_links),
    census AS (SELECT count(DISTINCT page)::DOUBLE AS n FROM named_lists),
    state (damping, iteration, page, rank) AS (
        SELECT unnest([0.8, 1.0]), 0, page, (page IN (SELECT page FROM named_lists))::INTEGER / n
        FROM (SELECT page FROM named_lists UNION SELECT dst FROM named_links), census
        UNION ALL
        SELECT damping, iteration + 1, page, sum(amount)
        FROM (
            SELECT damping, iteration, page, (1 - damping) / n AS amount FROM state, census
            UNION ALL
            SELECT damping, iteration, dst, damping * rank * weight FROM state JOIN weighted ON src = page
        )
        WHERE iteration < 15
        GROUP BY damping, iteration, page
    )
SELECT * FROM state
