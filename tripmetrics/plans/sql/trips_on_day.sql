SELECT DATE '2019-10-15' AS day, count(*) AS trips FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) = DATE '2019-10-15'
