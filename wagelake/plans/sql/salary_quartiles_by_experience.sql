SELECT experience_level, count(*) AS rows, quantile_cont(salary_usd, 0.25) AS q1,
  quantile_cont(salary_usd, 0.5) AS median, quantile_cont(salary_usd, 0.75) AS q3
FROM salaries_clean GROUP BY experience_level
