SELECT employee_country,
  count(*) FILTER (WHERE trim(company_country, ' ') = employee_country) AS local_rows,
  avg(salary_usd) FILTER (WHERE trim(company_country, ' ') = employee_country) AS local_average,
  count(*) FILTER (WHERE NOT (trim(company_country, ' ') = employee_country)) AS abroad_rows,
  avg(salary_usd) FILTER (WHERE NOT (trim(company_country, ' ') = employee_country)) AS abroad_average
FROM salaries_clean GROUP BY employee_country
