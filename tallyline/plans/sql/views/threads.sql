-- uses: posts
SELECT
    coalesce(q.post_id, a.parent_id) AS question_id,
    q.post_id IS NOT NULL AS has_question,
    coalesce(tag, '') AS tag,
    accepted_answer_id IS NOT NULL AS accepted,
    coalesce(answers, 0) AS answers,
    question_id IN (SELECT post_id FROM posts WHERE post_type = 1 AND accepted_answer_id IS NOT NULL) AS ever_accepted
FROM (
    SELECT * FROM posts WHERE post_type = 1
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY delivered_at DESC, line_id DESC) = 1
) AS q
FULL JOIN (SELECT parent_id, count(*) AS answers FROM posts WHERE post_type = 2 GROUP BY parent_id) AS a
    ON q.post_id = a.parent_id
