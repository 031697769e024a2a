WITH q AS (
  SELECT job_title, quantile_cont(salary_usd, 0.25) AS q1, quantile_cont(salary_usd, 0.75) AS q3
  FROM salaries_clean GROUP BY job_title HAVING count(*) >= 20
)
SELECT c.response_id, c.revision, c.job_title, c.salary_usd, q.q1, q.q3
FROM salaries_clean c JOIN q ON c.job_title = q.job_title
WHERE c.salary_usd < q.q1 - 1.5 * (q.q3 - q.q1) OR c.salary_usd > q.q3 + 1.5 * (q.q3 - q.q1)
