-- uses: link_lists, visits, posts, trips
SELECT
    source,
    line_id,
    delivered_at,
    line,
    CASE
        WHEN line IS NULL THEN 'unreadable'
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN short THEN 'short'
        WHEN NOT sound THEN 'bad_value'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT 'link_lines', trim(line, ' :') = '', line_id IN (SELECT line_id FROM link_lists), *
    FROM link_lines
    UNION ALL
    SELECT 'visit_lines', len(string_split(line, ',')) < 21, line_id IN (SELECT line_id FROM visits), *
    FROM visit_lines
    UNION ALL
    SELECT 'post_lines', len(string_split(line, ',')) < 6, line_id IN (SELECT line_id FROM posts), *
    FROM post_lines
    UNION ALL
    SELECT 'trip_lines', len(string_split(line, ',')) < 14, line_id IN (SELECT line_id FROM trips), * EXCLUDE (vendor)
    FROM trip_lines
) AS checked (source, short, sound)
