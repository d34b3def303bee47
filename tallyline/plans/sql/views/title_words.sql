-- uses: delimiters
SELECT title_no, page, place, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
FROM (
    SELECT title_no, page, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT row_number() OVER () AS title_no, page, string_split(translate(line, characters, line_feeds), chr(10)) AS pieces
        FROM title_lines, delimiters
    )
)
WHERE piece <> '' AND word NOT IN (SELECT line FROM stop_words WHERE line IS NOT NULL)
