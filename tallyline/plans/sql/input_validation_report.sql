-- uses: verdicts
SELECT source, verdict, count(*) AS line_count, count(DISTINCT line) AS distinct_lines, min(line_id) AS first_line_id
FROM verdicts
GROUP BY ALL
