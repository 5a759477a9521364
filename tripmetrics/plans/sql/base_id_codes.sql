WITH b AS (
    SELECT *, CASE WHEN regexp_full_match(substr(trim(dispatching_base_num), 2), '[0-9]+')
                   THEN TRY_CAST(substr(trim(dispatching_base_num), 2) AS BIGINT) END AS n
    FROM hvfhv_trips
)
SELECT CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
         || CASE WHEN length(lower(to_hex(n))) < 3 THEN lpad(lower(to_hex(n)), 3, '0') ELSE lower(to_hex(n)) END
       END AS base_id,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       CAST(timezone('UTC', dropoff_datetime) AS DATE) AS dropoff_date,
       pulocationid, dolocationid
FROM b
