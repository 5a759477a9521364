SELECT z.zone, sum(g.total_amount) AS total_amount
FROM green_trips g LEFT JOIN zones z ON g.pulocationid = z.locationid
WHERE CAST(try_strptime(g.lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2019-10-18'
GROUP BY z.zone
HAVING sum(g.total_amount) > 13000
ORDER BY total_amount DESC, z.zone
