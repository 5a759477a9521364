WITH stg_fhv AS (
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
),
known_zones AS (SELECT locationid, borough, zone FROM zones WHERE borough <> 'Unknown'),
fact_fhv_trips AS (
    SELECT t.tripid, t.dispatching_base_num, 'FHV' AS service_type,
           t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
           t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
           t.pickup_datetime, t.dropoff_datetime,
           CAST(year(t.pickup_datetime) AS BIGINT) AS year, CAST(month(t.pickup_datetime) AS BIGINT) AS month,
           t.sr_flag, t.affiliated_base_number
    FROM stg_fhv t
    JOIN known_zones p ON t.pickup_locationid = p.locationid
    JOIN known_zones d ON t.dropoff_locationid = d.locationid
)
SELECT * FROM fact_fhv_trips
