SELECT 'yellow_tripdata_2020%' AS pattern, count(*) AS rows FROM yellow_trips WHERE filename LIKE 'yellow_tripdata_2020%'
UNION ALL SELECT 'green_tripdata_2020%', count(*) FROM green_trips WHERE filename LIKE 'green_tripdata_2020%'
UNION ALL SELECT 'yellow_tripdata_2019-03%', count(*) FROM yellow_trips WHERE filename LIKE 'yellow_tripdata_2019-03%'
