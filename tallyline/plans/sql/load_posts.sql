-- uses: posts
SELECT line_id, post_type, post_id, accepted_answer_id, parent_id, score, tag FROM posts
