SELECT company_country, count(DISTINCT job_title) AS titles FROM salaries_clean GROUP BY company_country
