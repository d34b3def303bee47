-- uses: latest_posts
SELECT post_id, post_type, accepted_answer_id, parent_id, score, tag, line_id, first_delivered_at FROM latest_posts
