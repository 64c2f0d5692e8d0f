SELECT id, "timestamp", temperature, humidity, wind_speed, weather_condition, weather_description,
       CASE WHEN weather_condition = 'Clear' THEN 'Clear'
            WHEN weather_condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Rainy'
            WHEN weather_condition = 'Snow' THEN 'Snowy'
            ELSE 'Other' END AS weather_category,
       CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week
FROM loaded_weather
WHERE NOT coalesce(weather_condition = 'Unknown' AND temperature = 0, false)
QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY id) = 1
