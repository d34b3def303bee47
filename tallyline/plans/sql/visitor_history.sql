-- uses: histories
SELECT visitor, first_ts, last_ts, visits, report_line FROM histories
