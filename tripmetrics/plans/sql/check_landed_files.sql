SELECT m.file_name, m.service, m.year, m.month
FROM file_manifest m
WHERE NOT EXISTS (
    SELECT 1 FROM (
        SELECT 'yellow' AS service, filename FROM yellow_trips
        UNION ALL SELECT 'green', filename FROM green_trips
        UNION ALL SELECT 'fhv', filename FROM fhv_trips
    ) l WHERE l.service = m.service AND l.filename = m.file_name)
