-- uses: posts
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(delivered_at)), max(delivered_at), INTERVAL 1 MONTH)) AS month
    FROM posts
)
SELECT tag, month::DATE AS month_start, count(*) AS questions, count(accepted_answer_id) AS accepted
FROM (
    SELECT * FROM months JOIN posts ON delivered_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, post_id ORDER BY delivered_at DESC, line_id DESC) = 1
)
WHERE post_type = 1
GROUP BY ALL
