-- uses: posts
SELECT *, min(delivered_at) OVER (PARTITION BY post_id) AS first_delivered_at
FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivered_at DESC, line_id DESC) = 1
