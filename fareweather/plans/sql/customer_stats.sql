WITH derived AS (
    SELECT
        t.*,
        (epoch(date_trunc('second', t.tpep_dropoff_datetime))
            - epoch(date_trunc('second', t.tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes,
        t.trip_distance / 0.621371 AS distance_km,
        CASE WHEN t.fare_amount > 0 THEN (t.tip_amount / t.fare_amount) * 100.0 ELSE 0.0 END AS tip_percentage_
    FROM yellow_trips t
),
fact AS (
    SELECT
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        trip_duration_minutes,
        distance_km,
        CASE WHEN distance_km <= 2 THEN '0-2 km' WHEN distance_km <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_bucket,
        fare_amount,
        tip_amount,
        tip_percentage_ AS tip_percentage,
        CASE payment_type
            WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
        END AS payment_type,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
        CAST(passenger_count AS INTEGER) AS passenger_count,
        CAST(PULocationID AS INTEGER) AS pickup_location_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_location_id
    FROM derived
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND trip_duration_minutes > 0 AND trip_duration_minutes < 300
      AND distance_km > 0 AND distance_km < 100
      AND fare_amount >= 0 AND fare_amount < 500
),
windowed AS (
    SELECT * FROM fact
    WHERE pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2022-04-01 00:00:00'
),
tiled AS (
    SELECT *, ntile(1000) OVER (PARTITION BY pickup_hour, pickup_day_of_week ORDER BY
                pickup_datetime NULLS FIRST, dropoff_datetime NULLS FIRST, distance_km NULLS FIRST,
                fare_amount NULLS FIRST, tip_amount NULLS FIRST, passenger_count NULLS FIRST,
                pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST, payment_type NULLS FIRST) AS sample_group
    FROM windowed
),
sampled AS (SELECT * FROM tiled WHERE sample_group <= 3),
profile AS (
    SELECT hour_of_day, day_of_week,
           avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
           min(weather_condition) AS weather_condition, min(weather_category) AS weather_category
    FROM loaded_weather
    WHERE temperature IS NOT NULL AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL
    GROUP BY hour_of_day, day_of_week
),
enriched AS (
    SELECT s.pickup_datetime, s.dropoff_datetime, s.trip_duration_minutes, s.distance_km, s.distance_bucket,
           s.fare_amount, s.tip_amount, s.tip_percentage, s.payment_type, s.pickup_hour, s.pickup_day_of_week,
           s.passenger_count, s.pickup_location_id, s.dropoff_location_id,
           p.temperature, p.humidity, p.wind_speed, p.weather_condition, p.weather_category
    FROM sampled s
    LEFT JOIN profile p ON s.pickup_hour = p.hour_of_day AND s.pickup_day_of_week = p.day_of_week
)
SELECT passenger_count, pickup_location_id, count(*) AS num_trips,
       sum(fare_amount + coalesce(tip_amount, 0)) AS total_spent,
       avg(coalesce(tip_percentage, 0)) AS avg_tip_percentage
FROM enriched
WHERE fare_amount IS NOT NULL AND tip_amount IS NOT NULL AND passenger_count IS NOT NULL AND passenger_count > 0
GROUP BY passenger_count, pickup_location_id
