WITH counts AS (
    SELECT pulocationid, count(*) AS trips FROM yellow_trips
    WHERE filename = 'yellow_tripdata_2019-10.parquet' GROUP BY pulocationid
)
SELECT c.pulocationid, c.trips, z.zone
FROM counts c LEFT JOIN zones z ON c.pulocationid = z.locationid
WHERE c.trips = (SELECT min(trips) FROM counts)
