-- uses: questions
SELECT
    question_id,
    tag,
    answers,
    accepted_answer_id IS NOT NULL AS accepted,
    best_answer_id,
    row_number() OVER (PARTITION BY tag ORDER BY answers DESC, question_id DESC)::INTEGER AS position
FROM questions
QUALIFY position <= 10
