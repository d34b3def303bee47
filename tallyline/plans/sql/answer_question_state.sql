-- uses: posts
WITH asked AS (
    SELECT * FROM posts
    WHERE post_type = 1
    QUALIFY row_number() OVER (PARTITION BY post_id, delivered_at ORDER BY line_id DESC) = 1
)
SELECT
    answer.line_id AS answer_line_id,
    answer.post_id AS answer_id,
    answer.parent_id AS question_id,
    CASE
        WHEN asked.line_id IS NOT NULL THEN 'known'
        WHEN answer.parent_id IN (SELECT post_id FROM asked) THEN 'early'
        ELSE 'orphan'
    END AS status,
    asked.line_id AS question_line_id,
    asked.tag,
    asked.score,
    asked.accepted_answer_id
FROM (SELECT * FROM posts WHERE post_type = 2) AS answer
ASOF LEFT JOIN asked ON answer.parent_id = asked.post_id AND answer.delivered_at >= asked.delivered_at
