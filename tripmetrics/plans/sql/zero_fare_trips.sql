SELECT count(*) FILTER (WHERE fare_amount = 0) AS zero_fares FROM yellow_trips
