SELECT *
FROM (
    SELECT book_id, unnest(regexp_extract_all(line, '[^\pZ\x09-\x0d\x1c-\x1f\x{85},;.?!\-:@\[\](){}_*/'']+')) AS token
    FROM book_lines
)
WHERE lower(token) NOT IN ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')
