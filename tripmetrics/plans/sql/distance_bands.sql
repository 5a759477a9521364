WITH rows AS (
    SELECT trip_distance FROM green_trips
    WHERE CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) >= DATE '2019-10-01'
      AND CAST(try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) < DATE '2019-11-01'
      AND trip_distance IS NOT NULL
)
SELECT 'up_to_1' AS band, count(*) FILTER (WHERE trip_distance <= 1) AS trips FROM rows
UNION ALL SELECT '1_to_3', count(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) FROM rows
UNION ALL SELECT '3_to_7', count(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) FROM rows
UNION ALL SELECT '7_to_10', count(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) FROM rows
UNION ALL SELECT 'over_10', count(*) FILTER (WHERE trip_distance > 10) FROM rows
