WITH yearly AS (
  SELECT experience_level, work_year, count(*) AS rows, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd
  FROM salaries_clean GROUP BY experience_level, work_year
)
SELECT experience_level, work_year, rows, average_salary_usd,
  100.0 * (average_salary_usd / lag(average_salary_usd) OVER (PARTITION BY experience_level ORDER BY work_year) - 1) AS change_pct
FROM yearly
