-- uses: top_five_stats
SELECT count_mean, count_sum, count_min, count_max, count_var FROM top_five_stats
