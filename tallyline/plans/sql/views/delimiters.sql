SELECT characters, repeat(chr(10), length(characters)) AS line_feeds
FROM (SELECT coalesce(string_agg(line, ''), '') AS characters FROM delimiter_lines)
