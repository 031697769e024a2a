SELECT company_country, count(*) AS rows, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS average_salary_usd,
  min(salary_usd) AS min_salary_usd, max(salary_usd) AS max_salary_usd
FROM salaries_clean GROUP BY company_country
