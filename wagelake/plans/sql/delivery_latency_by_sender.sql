WITH firsts AS (
  SELECT source_file, min(delivered_at) AS first_delivery, count(*) AS deliveries FROM response_files GROUP BY 1
), received AS (SELECT DISTINCT source_file FROM salary_responses),
per_file AS (
  SELECT split_part(f.source_file, '/', 1) AS sender, f.deliveries,
    epoch_us(f.first_delivery - (CAST(strptime(regexp_extract(f.source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) + INTERVAL 1 DAY)) / 3.6e9 AS delay_hours,
    r.source_file IS NULL AS missing
  FROM firsts f LEFT JOIN received r ON f.source_file = r.source_file
)
SELECT sender, count(*) AS files, CAST(sum(deliveries) AS BIGINT) AS deliveries,
  CAST(sum(deliveries) - count(*) AS BIGINT) AS repeated_deliveries, count(*) FILTER (WHERE missing) AS missing_files,
  avg(delay_hours) AS average_delay_hours, max(delay_hours) AS max_delay_hours
FROM per_file GROUP BY sender
