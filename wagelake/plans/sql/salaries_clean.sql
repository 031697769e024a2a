SELECT response_id, revision, work_year, experience_level, employment_type, job_title, salary,
  salary_currency, salary_usd, employee_country, company_country, company_size, work_mode
FROM salaries_clean
