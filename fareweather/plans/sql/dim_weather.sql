WITH dedup AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY landed_at, run_id, source_file) AS rn
    FROM weather_docs d
    WHERE dt IS NOT NULL
),
obs AS (
    SELECT make_timestamp(dt * 1000000) AS ts,
           d.main.temp AS temperature,
           d.main.humidity AS humidity,
           d.wind.speed AS wind_speed,
           d.weather[1].main AS weather_condition,
           d.weather[1].description AS weather_description,
           d.simulated, d.weather_category AS supplied
    FROM dedup d
    WHERE rn = 1
)
SELECT ts AS "timestamp", temperature, CAST(humidity AS INTEGER) AS humidity, wind_speed,
       weather_condition, weather_description,
       CASE WHEN simulated AND supplied IS NOT NULL THEN supplied
                WHEN weather_condition = 'Clear' THEN 'Clear'
                WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
                WHEN weather_condition = 'Snow' THEN 'Snowy'
                ELSE 'Other' END AS weather_category,
       CAST(hour(ts) AS INTEGER) AS hour_of_day, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week
FROM obs
