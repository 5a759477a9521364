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
),
stg_yellow AS (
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
),
known_zones AS (SELECT locationid, borough, zone FROM zones WHERE borough <> 'Unknown'),
trips_unioned AS (
    SELECT *, 'Green' AS service_type FROM stg_green
    UNION ALL
    SELECT *, 'Yellow' AS service_type FROM stg_yellow
),
fact_trips AS (
    SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
           d.borough AS dropoff_borough, d.zone AS dropoff_zone
    FROM trips_unioned t
    JOIN known_zones p ON t.pickup_locationid = p.locationid
    JOIN known_zones d ON t.dropoff_locationid = d.locationid
),
quarterly AS (
    SELECT service_type, year(pickup_datetime) AS year, quarter(pickup_datetime) AS quarter,
           date_trunc('quarter', pickup_datetime) AS quarter_start,
           sum(total_amount) AS quarterly_revenue
    FROM fact_trips
    WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
    GROUP BY ALL
),
growth AS (
    SELECT c.service_type, CAST(c.year AS INTEGER) AS year, CAST(c.quarter AS INTEGER) AS quarter,
           c.quarter_start, c.quarterly_revenue, p.quarterly_revenue AS prev_year_revenue,
           round((c.quarterly_revenue - p.quarterly_revenue) * 100 / nullif(p.quarterly_revenue, 0), 2) AS g
    FROM quarterly c
    LEFT JOIN quarterly p ON p.service_type = c.service_type AND p.quarter = c.quarter AND p.year = c.year - 1
    WHERE c.year = 2020
),
rows AS (SELECT service_type, quarter, CAST(g AS DOUBLE) AS revenue_growth_pct FROM growth WHERE g IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_type ORDER BY revenue_growth_pct DESC, quarter) AS best_rank,
              row_number() OVER (PARTITION BY service_type ORDER BY revenue_growth_pct ASC, quarter) AS worst_rank
    FROM rows
)
SELECT service_type, 'best' AS kind, quarter, revenue_growth_pct FROM ranked WHERE best_rank = 1
UNION ALL
SELECT service_type, 'worst' AS kind, quarter, revenue_growth_pct FROM ranked WHERE worst_rank = 1
