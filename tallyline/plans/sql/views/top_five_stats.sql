-- uses: top_five_words
SELECT
    mean::BIGINT AS count_mean,
    sum(occurrences)::BIGINT AS count_sum,
    min(occurrences) AS count_min,
    max(occurrences) AS count_max,
    (sum((occurrences - mean) * (occurrences - mean)) // count(*))::BIGINT AS count_var
FROM (SELECT occurrences, sum(occurrences) OVER () // count(*) OVER () AS mean FROM top_five_words)
GROUP BY mean
