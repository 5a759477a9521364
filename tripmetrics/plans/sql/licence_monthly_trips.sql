WITH f AS (
    SELECT hvfhs_license_num, dispatching_base_num, timezone('UTC', pickup_datetime) AS ts,
           TRY_CAST(regexp_extract(filename, '_(\d{4})-(\d{2})\.', 1) AS INTEGER) AS file_year,
           TRY_CAST(regexp_extract(filename, '_(\d{4})-(\d{2})\.', 2) AS INTEGER) AS file_month
    FROM hvfhv_trips
)
SELECT hvfhs_license_num, file_year, file_month, count(*) AS trips,
       count(*) FILTER (WHERE year(ts) = file_year AND month(ts) = file_month) AS trips_in_file_month,
       count(DISTINCT dispatching_base_num) AS bases
FROM f GROUP BY ALL
