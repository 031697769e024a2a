WITH names AS (
  SELECT source_file FROM response_files UNION SELECT source_file FROM salary_responses
), dated AS (
  SELECT source_file, split_part(source_file, '/', 1) AS sender,
    CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM names
), prev AS (
  SELECT d.source_file, d.file_date,
    (SELECT max(e.file_date) FROM dated e WHERE e.sender = d.sender AND e.file_date < d.file_date) AS prev_date
  FROM dated d
)
SELECT l.source_file, count(*) AS lines,
  CAST(count(*) FILTER (WHERE CAST(l.submitted_at AS DATE) <= p.prev_date) AS BIGINT) AS late_lines,
  CAST(max(p.file_date - CAST(l.submitted_at AS DATE)) AS INTEGER) AS max_lag_days
FROM salary_responses l JOIN prev p ON l.source_file = p.source_file
GROUP BY l.source_file
