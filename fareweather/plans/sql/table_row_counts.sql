SELECT 'yellow_trips' AS table_name, count(*)::BIGINT AS row_count FROM yellow_trips
UNION ALL SELECT 'weather_docs', count(*) FROM weather_docs
UNION ALL SELECT 'weather_landing', count(*) FROM weather_landing
UNION ALL SELECT 'loaded_weather', count(*) FROM loaded_weather
