WITH profile AS (
    SELECT hour_of_day, day_of_week,
           avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
           min(weather_condition) AS weather_condition, min(weather_category) AS weather_category
    FROM loaded_weather
    WHERE temperature IS NOT NULL AND hour_of_day IS NOT NULL AND day_of_week IS NOT NULL
    GROUP BY hour_of_day, day_of_week
)
SELECT * FROM profile
ORDER BY hour_of_day, day_of_week
