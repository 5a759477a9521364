WITH stg_green AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY vendorid, lpep_pickup_datetime
                                     ORDER BY lpep_dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, ratecodeid ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, trip_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, filename ASC NULLS LAST) AS rn
        FROM green_trips WHERE vendorid IS NOT NULL)
    SELECT md5(concat_ws('-', CAST(vendorid AS VARCHAR), coalesce(lpep_pickup_datetime, '_tm_null_'))) AS tripid, vendorid, ratecodeid,
           pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
           try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime, try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
           store_and_fwd_flag, passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
           CAST(trip_type AS INTEGER) AS trip_type,
           CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
           CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
           CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
           CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
           CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
           CAST(coalesce(payment_type, 0) AS INTEGER) AS payment_type,
           CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
    FROM ranked WHERE rn = 1
), stg_yellow AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY vendorid, tpep_pickup_datetime
                                     ORDER BY tpep_dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, ratecodeid ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST, filename ASC NULLS LAST) AS rn
        FROM yellow_trips WHERE vendorid IS NOT NULL)
    SELECT md5(concat_ws('-', CAST(vendorid AS VARCHAR), coalesce(CASE WHEN epoch_us(tpep_pickup_datetime) % 1000000 = 0 THEN strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S.%f') END, '_tm_null_'))) AS tripid, vendorid, ratecodeid,
           pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
           timezone('UTC', tpep_pickup_datetime) AS pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS dropoff_datetime,
           store_and_fwd_flag, passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
           CAST(1 AS INTEGER) AS trip_type,
           CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra,
           CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
           CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
           CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
           CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
           CAST(coalesce(payment_type, 0) AS INTEGER) AS payment_type,
           CASE coalesce(payment_type, 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
    FROM ranked WHERE rn = 1
), stg_fhv AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY dispatching_base_num, pickup_datetime
                                     ORDER BY dropoff_datetime ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST, sr_flag ASC NULLS LAST, affiliated_base_number ASC NULLS LAST, filename ASC NULLS LAST) AS rn
        FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
    SELECT md5(concat_ws('-', dispatching_base_num, coalesce(CASE WHEN epoch_us(pickup_datetime) % 1000000 = 0 THEN strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S') ELSE strftime(timezone('UTC', pickup_datetime), '%Y-%m-%d %H:%M:%S.%f') END, '_tm_null_'))) AS tripid,
           dispatching_base_num, CAST(pulocationid AS INTEGER) AS pickup_locationid,
           CAST(dolocationid AS INTEGER) AS dropoff_locationid,
           timezone('UTC', pickup_datetime) AS pickup_datetime, timezone('UTC', dropoff_datetime) AS dropoff_datetime,
           sr_flag, affiliated_base_number
    FROM ranked WHERE rn = 1
)
SELECT 'stg_green' AS relation, count(*) FILTER (WHERE tripid IS NULL) AS null_tripids FROM stg_green
UNION ALL SELECT 'stg_yellow', count(*) FILTER (WHERE tripid IS NULL) FROM stg_yellow
UNION ALL SELECT 'stg_fhv', count(*) FILTER (WHERE tripid IS NULL) FROM stg_fhv
