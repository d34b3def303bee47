-- uses: latest_posts
SELECT post_id, delivered_at, line_id, post_type, accepted_answer_id, parent_id, score, tag, first_delivered_at
FROM latest_posts
