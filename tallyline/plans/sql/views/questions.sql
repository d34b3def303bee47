-- uses: latest_posts
SELECT
    q.post_id AS question_id,
    q.tag,
    q.accepted_answer_id,
    coalesce(q.score, 0) AS score,
    count(a.post_id) AS answers,
    max(a.points) AS best_score,
    first(a.post_id ORDER BY a.points DESC, a.post_id DESC) AS best_answer_id
FROM latest_posts AS q
LEFT JOIN (SELECT *, coalesce(score, 0) AS points FROM latest_posts WHERE post_type = 2) AS a ON a.parent_id = q.post_id
WHERE q.post_type = 1
GROUP BY ALL
