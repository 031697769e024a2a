WITH d AS (SELECT * FROM raw_lines QUALIFY row_number() OVER (PARTITION BY response_id, revision) = 1),
pairs AS (SELECT *, lag(work_year) OVER w AS prev_work_year, lag(experience_level) OVER w AS prev_experience_level, lag(employment_type) OVER w AS prev_employment_type, lag(job_title) OVER w AS prev_job_title, lag(salary) OVER w AS prev_salary, lag(salary_currency) OVER w AS prev_salary_currency, lag(salary_in_usd) OVER w AS prev_salary_in_usd, lag(employee_residence) OVER w AS prev_employee_residence, lag(remote_ratio) OVER w AS prev_remote_ratio, lag(company_location) OVER w AS prev_company_location, lag(company_size) OVER w AS prev_company_size, lag(revision) OVER w AS prev_revision FROM d WINDOW w AS (PARTITION BY response_id ORDER BY revision)
  QUALIFY prev_revision IS NOT NULL)
SELECT 'work_year' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE work_year IS DISTINCT FROM prev_work_year) AS changed, count(*) FILTER (WHERE work_year IS DISTINCT FROM prev_work_year) / count(*) AS share FROM pairs
UNION ALL
SELECT 'experience_level' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE experience_level IS DISTINCT FROM prev_experience_level) AS changed, count(*) FILTER (WHERE experience_level IS DISTINCT FROM prev_experience_level) / count(*) AS share FROM pairs
UNION ALL
SELECT 'employment_type' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE employment_type IS DISTINCT FROM prev_employment_type) AS changed, count(*) FILTER (WHERE employment_type IS DISTINCT FROM prev_employment_type) / count(*) AS share FROM pairs
UNION ALL
SELECT 'job_title' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE job_title IS DISTINCT FROM prev_job_title) AS changed, count(*) FILTER (WHERE job_title IS DISTINCT FROM prev_job_title) / count(*) AS share FROM pairs
UNION ALL
SELECT 'salary' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE salary IS DISTINCT FROM prev_salary) AS changed, count(*) FILTER (WHERE salary IS DISTINCT FROM prev_salary) / count(*) AS share FROM pairs
UNION ALL
SELECT 'salary_currency' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE salary_currency IS DISTINCT FROM prev_salary_currency) AS changed, count(*) FILTER (WHERE salary_currency IS DISTINCT FROM prev_salary_currency) / count(*) AS share FROM pairs
UNION ALL
SELECT 'salary_in_usd' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE salary_in_usd IS DISTINCT FROM prev_salary_in_usd) AS changed, count(*) FILTER (WHERE salary_in_usd IS DISTINCT FROM prev_salary_in_usd) / count(*) AS share FROM pairs
UNION ALL
SELECT 'employee_residence' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE employee_residence IS DISTINCT FROM prev_employee_residence) AS changed, count(*) FILTER (WHERE employee_residence IS DISTINCT FROM prev_employee_residence) / count(*) AS share FROM pairs
UNION ALL
SELECT 'remote_ratio' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE remote_ratio IS DISTINCT FROM prev_remote_ratio) AS changed, count(*) FILTER (WHERE remote_ratio IS DISTINCT FROM prev_remote_ratio) / count(*) AS share FROM pairs
UNION ALL
SELECT 'company_location' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE company_location IS DISTINCT FROM prev_company_location) AS changed, count(*) FILTER (WHERE company_location IS DISTINCT FROM prev_company_location) / count(*) AS share FROM pairs
UNION ALL
SELECT 'company_size' AS column_name, count(*) AS revisions, count(*) FILTER (WHERE company_size IS DISTINCT FROM prev_company_size) AS changed, count(*) FILTER (WHERE company_size IS DISTINCT FROM prev_company_size) / count(*) AS share FROM pairs
