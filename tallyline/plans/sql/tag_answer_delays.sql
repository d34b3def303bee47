-- uses: latest_posts
SELECT * EXCLUDE (waits), waits[(answered + 1) // 2] AS median_days, waits[(9 * answered + 9) // 10] AS p90_days
FROM (
    SELECT tag, count(*) AS questions, count(wait) AS answered, list(wait ORDER BY wait NULLS LAST) AS waits
    FROM (
        SELECT
            tag,
            (
                SELECT min(greatest(a.first_delivered_at::DATE - q.first_delivered_at::DATE, 0))::INTEGER
                FROM latest_posts AS a
                WHERE a.post_type = 2 AND a.parent_id = q.post_id
            ) AS wait
        FROM latest_posts AS q
        WHERE post_type = 1
    )
    GROUP BY tag
)
