-- input
month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(submitted_at)), date_trunc('month', max(submitted_at)), INTERVAL 1 MONTH)) AS m
    FROM salary_responses)
),
raw_lines AS (
  SELECT s.* REPLACE (CAST(e.month_end AS VARCHAR) AS source_file)
  FROM salary_responses s JOIN month_ends e ON s.submitted_at < e.month_end + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY e.month_end, s.response_id ORDER BY s.revision DESC) = 1
)
-- query
SELECT CAST(source_file AS DATE) AS month_end, experience_level, count(*) AS responses, avg(salary_usd) AS average_salary_usd
FROM salaries_clean GROUP BY ALL
