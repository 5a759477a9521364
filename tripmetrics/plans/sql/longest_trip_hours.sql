SELECT 'yellow_tripdata_2019-10.parquet' AS filename,
       max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0) AS longest_hours
FROM yellow_trips WHERE filename = 'yellow_tripdata_2019-10.parquet'
