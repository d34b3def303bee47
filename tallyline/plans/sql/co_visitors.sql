-- uses: visits
WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY visitor) AS bookings
    FROM (SELECT DISTINCT booking, visitor FROM visits WHERE booking <> '')
)
SELECT
    a.visitor AS visitor_a,
    b.visitor AS visitor_b,
    count(*) AS shared_bookings,
    count(*) / (a.bookings + b.bookings - count(*)) AS overlap
FROM seats AS a
JOIN seats AS b ON a.booking = b.booking AND a.visitor < b.visitor
GROUP BY a.visitor, b.visitor, a.bookings, b.bookings
HAVING count(*) >= 2
