-- uses: title_words
WITH uses AS (
    SELECT title_no, word, count(*) OVER (PARTITION BY word) AS support
    FROM (SELECT DISTINCT title_no, word FROM title_words)
)
SELECT
    a.word AS word_a,
    b.word AS word_b,
    count(*) AS titles,
    count(*) * (SELECT count(DISTINCT title_no) FROM uses) / (a.support * b.support) AS lift
FROM uses AS a
JOIN uses AS b ON a.title_no = b.title_no AND a.word < b.word
GROUP BY a.word, b.word, a.support, b.support
HAVING count(*) >= 3
