-- uses: delimiters
SELECT book_id, line_no, place, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
FROM (
    SELECT book_id, line_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(translate(line, characters, line_feeds), chr(10)) AS pieces FROM book_lines, delimiters)
)
WHERE piece <> '' AND word NOT IN (SELECT line FROM stop_words WHERE line IS NOT NULL)
