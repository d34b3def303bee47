SELECT line, ids[1] AS page, ids[2:] AS targets
FROM (SELECT line, regexp_extract_all(line, '[^ :]+') AS ids FROM named_link_lines)
WHERE len(ids) > 0
