WITH limits AS (
  SELECT column_name, min(max_length) AS max_length FROM warehouse_columns
  WHERE max_length IS NOT NULL GROUP BY column_name
), vals AS (
  SELECT 'company_country' AS column_name, company_country AS value FROM salaries_clean
  UNION ALL SELECT 'experience_level', experience_level FROM salaries_clean
  UNION ALL SELECT 'job_title', job_title FROM salaries_clean
)
SELECT DISTINCT v.column_name, v.value, CAST(length(v.value) AS INTEGER) AS length, CAST(l.max_length AS INTEGER) AS max_length
FROM vals v JOIN limits l ON v.column_name = l.column_name
WHERE length(v.value) > l.max_length
