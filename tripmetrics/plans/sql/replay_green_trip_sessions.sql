WITH events AS (
    SELECT try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS event_time, pulocationid AS pu_location_id,
           dolocationid AS do_location_id, passenger_count, trip_distance
    FROM green_trips
    WHERE filename = 'green_tripdata_2019-10.csv.gz' AND event_time IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time - lag(event_time) OVER w > INTERVAL 300 SECOND THEN 1 ELSE 0 END AS new_session
    FROM events
    WINDOW w AS (PARTITION BY pu_location_id, do_location_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY event_time
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
)
SELECT min(event_time) AS session_start, max(event_time) + INTERVAL 300 SECOND AS session_end,
       pu_location_id, do_location_id,
       CAST(date_diff('second', min(event_time), max(event_time) + INTERVAL 300 SECOND) AS BIGINT) AS session_duration,
       count(*) AS trip_count, sum(trip_distance) AS total_distance, sum(passenger_count) AS total_passengers
FROM numbered
GROUP BY pu_location_id, do_location_id, sid
