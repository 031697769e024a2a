SELECT job_title, count(*) AS rows, quantile_cont(salary_usd, 0.5) AS median_salary_usd
FROM salaries_clean GROUP BY job_title
