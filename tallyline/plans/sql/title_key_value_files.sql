SELECT split_part(text, chr(9), 1) AS page, regexp_extract(text, '\t(.*)', 1) AS title
FROM (SELECT concat(page, chr(9) || line) AS text FROM title_lines)
WHERE NOT regexp_matches(text, '[\r\n]')
