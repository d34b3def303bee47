-- uses: threads
SELECT tag, accepted, count(*) AS questions, sum(t.answers)::BIGINT AS answers, avg(t.answers) AS avg_answers
FROM threads AS t
WHERE has_question
GROUP BY tag, accepted
