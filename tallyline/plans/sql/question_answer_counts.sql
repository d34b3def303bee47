-- uses: threads
SELECT question_id, has_question, tag, accepted, answers FROM threads
