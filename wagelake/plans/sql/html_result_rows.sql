WITH t AS (
  SELECT job_title, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd FROM salaries_clean GROUP BY job_title
)
SELECT job_title,
  '<tr><td>' || replace(replace(replace(job_title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
  || '</td><td>' || printf('%.6f', average_salary_usd) || '</td></tr>' AS html
FROM t
