-- uses: top_ten_pairs, histories, punctuality
SELECT 'top_visitor_host_pairs' AS report, position::BIGINT AS line_no, pair || chr(9) || visits AS line
FROM top_ten_pairs
UNION ALL
SELECT 'visitor_history', row_number() OVER (ORDER BY visitor), report_line FROM histories
UNION ALL
SELECT 'hourly_punctuality', row_number() OVER (ORDER BY hour), report_line FROM punctuality
