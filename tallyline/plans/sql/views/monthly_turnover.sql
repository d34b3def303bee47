-- uses: visits
WITH
    came AS (
        SELECT DISTINCT visitor, date_trunc('month', appointment_ts) AS start
        FROM visits WHERE appointment_ts IS NOT NULL
    ),
    histories AS (SELECT *, lag(start) OVER (PARTITION BY visitor ORDER BY start) AS last_seen FROM came),
    months AS (
        SELECT
            start,
            count(*) AS visitors,
            count(*) FILTER (last_seen IS NULL) AS newcomers,
            count(*) FILTER (last_seen = start - INTERVAL 1 MONTH) AS stayed,
            count(*) FILTER (last_seen < start - INTERVAL 1 MONTH) AS returned
        FROM histories
        GROUP BY start
    )
SELECT
    strftime(this.start, '%Y-%m') AS month,
    this.* EXCLUDE (start),
    coalesce(previous.visitors, 0) - this.stayed AS lapsed,
    (sum(this.newcomers) OVER (ORDER BY this.start))::BIGINT AS seen_so_far
FROM months AS this LEFT JOIN months AS previous ON previous.start = this.start - INTERVAL 1 MONTH
