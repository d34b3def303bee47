-- uses: threads
SELECT *, row_number() OVER (ORDER BY solved DESC, tag)::INTEGER AS position
FROM (
    SELECT
        tag,
        count(*) FILTER (accepted) AS solved,
        avg(answers) FILTER (accepted) AS avg_answers_solved,
        count(*) FILTER (NOT accepted) AS unsolved,
        avg(answers) FILTER (NOT accepted) AS avg_answers_unsolved
    FROM threads
    WHERE has_question
    GROUP BY tag
)
QUALIFY position <= 30
