SELECT count(DISTINCT pulocationid) AS distinct_pickup_locations, count(*) AS rows
FROM yellow_trips
WHERE filename IN ('yellow_tripdata_2019-01.parquet', 'yellow_tripdata_2019-02.parquet',
                   'yellow_tripdata_2019-03.parquet', 'yellow_tripdata_2019-04.parquet',
                   'yellow_tripdata_2019-05.parquet', 'yellow_tripdata_2019-06.parquet')
