-- uses: named_ranks
SELECT page, coalesce(listed, []) AS neighbours, rank
FROM named_ranks
LEFT JOIN (SELECT page, flatten(list(targets ORDER BY line)) AS listed FROM named_lists GROUP BY page) USING (page)
WHERE damping = 1 AND iteration = 15
