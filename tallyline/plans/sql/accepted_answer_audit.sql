-- uses: questions
SELECT
    question_id,
    q.accepted_answer_id,
    answers,
    best_score,
    CASE
        WHEN a.post_id IS NULL THEN 'missing'
        WHEN a.parent_id <> question_id THEN 'other_question'
        WHEN coalesce(a.score, 0) < best_score THEN 'outscored'
        ELSE 'best'
    END AS status
FROM questions AS q
LEFT JOIN latest_posts AS a ON a.post_id = q.accepted_answer_id AND a.post_type = 2
WHERE q.accepted_answer_id IS NOT NULL
