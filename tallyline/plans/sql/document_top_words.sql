-- uses: delimiters
SELECT
    lang,
    word,
    count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share,
    row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word DESC)::INTEGER AS position
FROM (
    SELECT lang, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
    FROM (
        SELECT lang, unnest(string_split(translate(text, characters, line_feeds), chr(10))) AS piece
        FROM documents, delimiters
    )
    WHERE piece <> ''
)
WHERE word NOT IN (SELECT line FROM stop_words WHERE line IS NOT NULL)
GROUP BY lang, word
QUALIFY position <= 10
