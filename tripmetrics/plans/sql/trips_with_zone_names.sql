SELECT y.*, p.zone AS pickup_zone, d.zone AS dropoff_zone
FROM yellow_trips y
LEFT JOIN zones p ON y.pulocationid = p.locationid
LEFT JOIN zones d ON y.dolocationid = d.locationid
