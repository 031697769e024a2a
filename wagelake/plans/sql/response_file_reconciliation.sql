WITH announced AS (
  SELECT source_file, count(*) AS deliveries, max(declared_rows) AS declared_rows FROM response_files GROUP BY 1
), received AS (
  SELECT source_file, count(*) AS lines FROM salary_responses GROUP BY 1
), both_sides AS (
  SELECT coalesce(a.source_file, r.source_file) AS source_file,
    CAST(coalesce(a.deliveries, 0) AS INTEGER) AS deliveries, a.declared_rows,
    CAST(coalesce(r.lines, 0) AS BIGINT) AS lines
  FROM announced a FULL OUTER JOIN received r ON a.source_file = r.source_file
)
SELECT source_file, deliveries, declared_rows, lines,
  CASE WHEN deliveries = 0 THEN 'unlisted' WHEN lines = 0 THEN 'missing'
       WHEN declared_rows IS NULL THEN 'unknown'
       WHEN lines < declared_rows * deliveries THEN 'short'
       WHEN lines > declared_rows * deliveries THEN 'long' ELSE 'ok' END AS status
FROM both_sides
