-- uses: posts
SELECT
    a.line_id AS answer_line_id, q.line_id AS question_line_id, a.post_id AS answer_id, q.post_id AS question_id, q.tag
FROM posts AS a
JOIN posts AS q ON a.parent_id = q.post_id
WHERE a.post_type = 2 AND q.post_type = 1 AND abs(epoch(a.delivered_at) - epoch(q.delivered_at)) <= 720 * 3600
