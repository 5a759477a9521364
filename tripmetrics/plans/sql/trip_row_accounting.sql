WITH known_zones AS (SELECT locationid FROM zones WHERE borough <> 'Unknown'),
fates AS (
    SELECT 'Green' AS service_type, r.filename, CAST(total_amount AS DECIMAL(38,9)) AS amount,
           CASE WHEN vendorid IS NULL THEN 'no_key' WHEN place > 1 AND this = kept THEN 'copy' WHEN place > 1 THEN 'same_key'
                WHEN pulocationid IN (SELECT locationid FROM known_zones) AND dolocationid IN (SELECT locationid FROM known_zones)
                THEN 'in_facts' ELSE 'unknown_zone' END AS fate
    FROM (SELECT *, row_number() OVER w AS place, first_value(this) OVER w AS kept
          FROM (SELECT *, to_json(struct_pack(lpep_dropoff_datetime := lpep_dropoff_datetime, store_and_fwd_flag := store_and_fwd_flag, ratecodeid := ratecodeid, pulocationid := pulocationid, dolocationid := dolocationid, passenger_count := passenger_count, trip_distance := trip_distance, fare_amount := fare_amount, extra := extra, mta_tax := mta_tax, tip_amount := tip_amount, tolls_amount := tolls_amount, ehail_fee := ehail_fee, improvement_surcharge := improvement_surcharge, total_amount := total_amount, payment_type := payment_type, trip_type := trip_type, congestion_surcharge := congestion_surcharge))::VARCHAR AS this FROM green_trips)
          WINDOW w AS (PARTITION BY vendorid, lpep_pickup_datetime ORDER BY lpep_dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, ratecodeid ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, trip_type ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, filename ASC NULLS LAST)) r
    UNION ALL
    SELECT 'Yellow' AS service_type, r.filename, CAST(total_amount AS DECIMAL(38,9)) AS amount,
           CASE WHEN vendorid IS NULL THEN 'no_key' WHEN place > 1 AND this = kept THEN 'copy' WHEN place > 1 THEN 'same_key'
                WHEN pulocationid IN (SELECT locationid FROM known_zones) AND dolocationid IN (SELECT locationid FROM known_zones)
                THEN 'in_facts' ELSE 'unknown_zone' END AS fate
    FROM (SELECT *, row_number() OVER w AS place, first_value(this) OVER w AS kept
          FROM (SELECT *, to_json(struct_pack(tpep_dropoff_datetime := tpep_dropoff_datetime, passenger_count := passenger_count, trip_distance := trip_distance, ratecodeid := ratecodeid, store_and_fwd_flag := store_and_fwd_flag, pulocationid := pulocationid, dolocationid := dolocationid, payment_type := payment_type, fare_amount := fare_amount, extra := extra, mta_tax := mta_tax, tip_amount := tip_amount, tolls_amount := tolls_amount, improvement_surcharge := improvement_surcharge, total_amount := total_amount, congestion_surcharge := congestion_surcharge, airport_fee := airport_fee))::VARCHAR AS this FROM yellow_trips)
          WINDOW w AS (PARTITION BY vendorid, tpep_pickup_datetime ORDER BY tpep_dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, ratecodeid ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST, filename ASC NULLS LAST)) r
    UNION ALL
    SELECT 'FHV' AS service_type, r.filename, CAST(NULL AS DECIMAL(38,9)) AS amount,
           CASE WHEN dispatching_base_num IS NULL THEN 'no_key' WHEN place > 1 AND this = kept THEN 'copy' WHEN place > 1 THEN 'same_key'
                WHEN pulocationid IN (SELECT locationid FROM known_zones) AND dolocationid IN (SELECT locationid FROM known_zones)
                THEN 'in_facts' ELSE 'unknown_zone' END AS fate
    FROM (SELECT *, row_number() OVER w AS place, first_value(this) OVER w AS kept
          FROM (SELECT *, to_json(struct_pack(dropoff_datetime := dropoff_datetime, pulocationid := pulocationid, dolocationid := dolocationid, sr_flag := sr_flag, affiliated_base_number := affiliated_base_number))::VARCHAR AS this FROM fhv_trips)
          WINDOW w AS (PARTITION BY dispatching_base_num, pickup_datetime ORDER BY dropoff_datetime ASC NULLS LAST, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST, sr_flag ASC NULLS LAST, affiliated_base_number ASC NULLS LAST, filename ASC NULLS LAST)) r
)
SELECT service_type, filename, fate, count(*) AS row_count, sum(amount) AS total_amount FROM fates GROUP BY ALL
