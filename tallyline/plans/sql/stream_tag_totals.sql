-- uses: threads
SELECT
    tag,
    count(*) FILTER (accepted) AS solved,
    count(*) FILTER (NOT accepted) AS unsolved,
    sum(answers)::BIGINT AS answers
FROM threads
WHERE has_question
GROUP BY tag
