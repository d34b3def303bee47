-- uses: posts
SELECT
    post_id,
    (row_number() OVER in_order)::INTEGER AS version,
    post_type,
    accepted_answer_id,
    parent_id,
    score,
    tag,
    line_id,
    delivered_at AS valid_from,
    lead(delivered_at) OVER in_order AS valid_to
FROM (
    SELECT *, struct_pack(post_type, accepted_answer_id, parent_id, score, tag) AS state
    FROM posts
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY post_id ORDER BY delivered_at, line_id)
)
WINDOW in_order AS (PARTITION BY post_id ORDER BY delivered_at, line_id)
