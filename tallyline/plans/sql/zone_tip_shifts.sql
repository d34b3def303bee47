-- uses: trips
WITH RECURSIVE
    tips AS (
        SELECT
            pickup_zone,
            dropoff_ts::DATE AS date,
            tip,
            dense_rank() OVER (PARTITION BY pickup_zone ORDER BY dropoff_ts::DATE) AS number
        FROM trips
        WHERE pickup_zone IS NOT NULL
    ),
    zones AS (
        SELECT pickup_zone, max(number) AS dates, 2 * var_pop(tip) * ln(count(*)) AS penalty, avg(tip) AS level
        FROM tips
        GROUP BY pickup_zone
    ),
    -- Costs are counted in penalties, and without the squares that every split has.
    days AS (
        SELECT
            pickup_zone,
            number,
            sum(count(*)) OVER so_far AS n,
            sum(sum(tip - level) / sqrt(penalty)) OVER so_far AS excess
        FROM tips JOIN zones USING (pickup_zone)
        WHERE penalty > 1e-20
        GROUP BY pickup_zone, number, penalty
        WINDOW so_far AS (PARTITION BY pickup_zone ORDER BY number)
    ),
    best (pickup_zone, number, n, excess, cost, cuts) USING KEY (pickup_zone, number) AS (
        SELECT pickup_zone, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, []::BIGINT[] FROM zones
        UNION ALL
        SELECT
            day.*,
            start.cost + 1 - pow(day.excess - start.excess, 2) / (day.n - start.n) AS total,
            list_append(start.cuts, day.number)
        FROM best AS newest
        JOIN days AS day ON day.pickup_zone = newest.pickup_zone AND day.number = greatest(newest.number + 1, 7)
        JOIN recurring.best AS start ON start.pickup_zone = day.pickup_zone AND start.number <= day.number - 7
        QUALIFY row_number() OVER (
            PARTITION BY day.pickup_zone ORDER BY round(total, 11), len(start.cuts), start.cuts
        ) = 1
    ),
    chosen AS (SELECT pickup_zone, cuts FROM best JOIN zones USING (pickup_zone) WHERE number = dates)
SELECT
    pickup_zone,
    (coalesce(len([cut FOR cut IN cuts IF cut < number]), 0) + 1)::INTEGER AS period,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS trips,
    avg(tip) AS avg_tip
FROM tips LEFT JOIN chosen USING (pickup_zone)
GROUP BY ALL
