WITH rows AS (
    SELECT filename, timezone('UTC', tpep_pickup_datetime) AS ts FROM yellow_trips
    UNION ALL SELECT filename, try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') FROM green_trips
    UNION ALL SELECT filename, timezone('UTC', pickup_datetime) FROM fhv_trips
    UNION ALL SELECT filename, timezone('UTC', pickup_datetime) FROM hvfhv_trips
),
parsed AS (
    SELECT filename, ts,
           TRY_CAST(regexp_extract(filename, '_(\d{4})-(\d{2})\.', 1) AS INTEGER) AS fy,
           TRY_CAST(regexp_extract(filename, '_(\d{4})-(\d{2})\.', 2) AS INTEGER) AS fm
    FROM rows
)
SELECT filename, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND (year(ts) <> fy OR month(ts) <> fm OR fy IS NULL OR fm IS NULL)) AS mismatched,
       count(*) FILTER (WHERE ts IS NULL) AS unparsed
FROM parsed GROUP BY filename
