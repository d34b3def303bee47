SELECT line_id, delivered_at, TRY_CAST(ids[1] AS BIGINT) AS page, TRY_CAST(ids[2:] AS BIGINT[]) AS targets
FROM (SELECT *, regexp_extract_all(line, '[^ :]+') AS ids FROM link_lines)
WHERE list_bool_and([regexp_full_match(id, '[+-]?\d{1,18}') FOR id IN ids])
