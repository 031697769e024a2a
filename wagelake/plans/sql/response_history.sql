WITH once AS (
  SELECT DISTINCT ON (response_id, revision) * FROM salary_responses
),
in_force AS (
  SELECT * FROM once a WHERE NOT EXISTS (
    SELECT 1 FROM once b
    WHERE b.response_id = a.response_id AND b.revision > a.revision AND b.submitted_at <= a.submitted_at)
),
compared AS (
  SELECT *, row(work_year, experience_level, employment_type, job_title, salary, salary_currency, salary_in_usd,
                employee_residence, remote_ratio, company_location, company_size) AS stated,
    lag(stated) OVER w AS stated_before, row_number() OVER w AS place
  FROM in_force WINDOW w AS (PARTITION BY response_id ORDER BY revision)
)
SELECT response_id, revision, submitted_at AS valid_from,
  lead(submitted_at) OVER (PARTITION BY response_id ORDER BY revision) AS valid_to,
  work_year, experience_level, employment_type, job_title, salary, salary_currency, salary_in_usd,
  employee_residence, remote_ratio, company_location, company_size
FROM compared WHERE place = 1 OR stated IS DISTINCT FROM stated_before
