-- uses: named_ranks
SELECT
    iteration AS round_no,
    sum(rank) AS total_rank,
    sum(CASE WHEN page IN (SELECT page FROM named_lists WHERE len(targets) > 0) THEN 0 ELSE rank END) AS dead_end_rank,
    max(rank) AS max_rank,
    sum(abs(rank - earlier)) AS total_change
FROM (SELECT *, lag(rank) OVER (PARTITION BY page ORDER BY iteration) AS earlier FROM named_ranks WHERE damping = 0.8)
WHERE iteration <= 10
GROUP BY iteration
