SELECT job_title, experience_level, count(*) AS rows, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd,
  quantile_cont(salary_usd, 0.5) AS median_salary_usd
FROM salaries_clean GROUP BY job_title, experience_level
