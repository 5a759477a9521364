-- The zone dimension: id as BIGINT, 'Boro' renamed 'Green' in the service zone.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zones
