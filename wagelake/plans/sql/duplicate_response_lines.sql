SELECT response_id, revision, source_file, count(*) AS copies
FROM raw_lines
GROUP BY response_id, revision, submitted_at, source_file, work_year, experience_level, employment_type, job_title, salary, salary_currency, salary_in_usd, employee_residence, remote_ratio, company_location, company_size
HAVING count(*) > 1
