WITH rows AS (
    SELECT dolocationid, tip_amount FROM green_trips
    WHERE pulocationid = (SELECT locationid FROM zones WHERE zone = 'Orrin Hollow North')
      AND try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2019-10-01'
      AND try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2019-11-01'
)
SELECT DISTINCT z.zone AS dropoff_zone, r.tip_amount AS max_tip_amount
FROM rows r LEFT JOIN zones z ON r.dolocationid = z.locationid
WHERE r.tip_amount = (SELECT max(tip_amount) FROM rows)
