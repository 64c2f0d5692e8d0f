WITH t AS (
    SELECT source_file, regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1) AS file_month,
           tpep_pickup_datetime AS p
    FROM yellow_trips
),
m AS (
    SELECT *, CAST(file_month || '-01' AS TIMESTAMP) AS s,
           CAST(file_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS e
    FROM t
)
SELECT source_file, file_month, count(*) AS rows,
       count(*) FILTER (WHERE p >= s AND p < e) AS in_month,
       count(*) FILTER (WHERE p < s) AS earlier,
       count(*) FILTER (WHERE p >= e) AS later,
       count(*) FILTER (WHERE p IS NULL) AS null_pickup,
       min(p) AS min_pickup, max(p) AS max_pickup
FROM m GROUP BY source_file, file_month
