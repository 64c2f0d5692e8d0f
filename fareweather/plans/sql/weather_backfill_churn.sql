SELECT make_timestamp(dt * 1000000) AS "timestamp",
       count(*) AS deliveries,
       count(DISTINCT run_id) AS runs,
       count(DISTINCT d.weather[1].main) AS distinct_conditions,
       min(d.main.temp) AS min_temperature,
       max(d.main.temp) AS max_temperature
FROM weather_docs d
WHERE dt IS NOT NULL
GROUP BY dt
HAVING count(*) > 1
ORDER BY 1
