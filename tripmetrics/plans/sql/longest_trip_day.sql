WITH rows AS (
    SELECT CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date, trip_distance FROM green_trips
    WHERE try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND trip_distance IS NOT NULL
)
SELECT DISTINCT pickup_date, trip_distance AS max_trip_distance FROM rows
WHERE trip_distance = (SELECT max(trip_distance) FROM rows)
