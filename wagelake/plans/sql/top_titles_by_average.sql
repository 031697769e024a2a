WITH per_title AS (
  SELECT job_title, count(*) AS rows, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd
  FROM salaries_clean GROUP BY job_title HAVING count(*) >= 50
)
SELECT CAST(row_number() OVER (ORDER BY average_salary_usd DESC, job_title) AS INTEGER) AS rank,
  job_title, rows, average_salary_usd
FROM per_title ORDER BY average_salary_usd DESC, job_title LIMIT 10
