SELECT job_title, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd
FROM salaries_clean GROUP BY job_title ORDER BY job_title LIMIT 10
