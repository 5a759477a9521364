SELECT timezone('UTC', pickup_datetime) AS pickup_datetime, timezone('UTC', dropoff_datetime) AS dropoff_datetime,
       pulocationid, dolocationid
FROM hvfhv_trips WHERE hvfhs_license_num = 'HV0003'
