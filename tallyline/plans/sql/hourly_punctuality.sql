-- uses: punctuality
SELECT hour, planned, late, avg_delay, early, avg_early, mean_abs_error, report_line FROM punctuality
