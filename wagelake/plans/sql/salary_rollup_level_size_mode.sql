SELECT experience_level, company_size, work_mode, count(*) AS rows,
  CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd
FROM salaries_clean GROUP BY ROLLUP (experience_level, company_size, work_mode)
