-- uses: link_lists
SELECT
    page,
    crawl_date,
    previous_date,
    len([target FOR target IN present IF list_contains(past, target)]) AS kept,
    len([target FOR target IN present IF NOT list_contains(past, target)]) AS added,
    len([target FOR target IN past IF NOT list_contains(present, target)]) AS removed
FROM (
    SELECT *, lag(crawl_date) OVER w AS previous_date, lag(present) OVER w AS past
    FROM (
        SELECT page, delivered_at::DATE AS crawl_date, list_distinct(targets) AS present
        FROM link_lists
        QUALIFY row_number() OVER (PARTITION BY page, crawl_date ORDER BY delivered_at DESC, line_id DESC) = 1
    )
    WINDOW w AS (PARTITION BY page ORDER BY crawl_date)
)
WHERE previous_date IS NOT NULL
