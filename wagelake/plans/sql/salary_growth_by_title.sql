WITH yearly AS (
  SELECT job_title, work_year, count(*) AS rows, quantile_cont(salary_usd, 0.5) AS median_salary_usd
  FROM salaries_clean GROUP BY job_title, work_year
)
SELECT job_title, work_year, rows, median_salary_usd,
  100.0 * (median_salary_usd / lag(median_salary_usd) OVER (PARTITION BY job_title ORDER BY work_year) - 1) AS change_pct
FROM yearly
