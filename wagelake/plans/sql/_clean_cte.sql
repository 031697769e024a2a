-- Shared CTEs over raw_lines (the stored lines unless a query supplies its own): strict number parsing, full Unicode lower-casing, clean rows.
-- DuckDB's lower() maps the dotted capital I to plain 'i' and has no final
-- sigma, and its default trim also strips no-break spaces, so both are
-- spelled out to match the clean step's rules.
typed AS (
  SELECT response_id, revision, submitted_at, source_file,
    CASE WHEN regexp_full_match(trim(work_year, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
         THEN try_cast(trim(work_year, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS work_year,
    experience_level, employment_type, job_title,
    CASE WHEN regexp_full_match(trim(salary, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
         THEN try_cast(trim(salary, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS salary,
    salary_currency,
    CASE WHEN regexp_full_match(trim(salary_in_usd, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
         THEN try_cast(trim(salary_in_usd, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END AS salary_in_usd,
    employee_residence,
    CASE WHEN regexp_full_match(trim(remote_ratio, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+')
         THEN try_cast(trim(remote_ratio, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS remote_ratio,
    company_location, company_size
  FROM raw_lines
),
normalised AS (
  SELECT response_id, revision, submitted_at, source_file, work_year,
    trim(experience_level, ' ') AS experience_level,
    trim(employment_type, ' ') AS employment_type,
    trim(regexp_replace(lower(replace(job_title, 'İ', 'i' || chr(775))),
                        '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), ' ') AS job_title,
    coalesce(salary, 0) AS salary,
    trim(coalesce(salary_currency, 'unknown'), ' ') AS salary_currency,
    salary_in_usd,
    trim(coalesce(employee_residence, 'unknown'), ' ') AS employee_residence,
    remote_ratio,
    coalesce(company_location, 'unknown') AS company_location,
    trim(coalesce(company_size, 'unknown'), ' ') AS company_size,
    (work_year IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL
     AND job_title IS NOT NULL AND salary_in_usd IS NOT NULL AND remote_ratio IS NOT NULL) AS is_complete
  FROM typed
),
labelled AS (
  SELECT *,
    CASE
      WHEN NOT is_complete THEN 'missing'
      WHEN NOT (experience_level IN ('EN', 'MI', 'SE', 'EX') AND employment_type IN ('FT', 'PT', 'CT', 'FL')
                AND remote_ratio IN (0, 50, 100) AND company_size IN ('S', 'M', 'L', 'unknown')) THEN 'invalid_code'
      WHEN NOT (salary > 0 AND salary_in_usd > 0) THEN 'not_positive'
      WHEN NOT (work_year <= 2025) THEN 'future_year'
    END AS reason
  FROM normalised
),
salaries_clean AS (
  SELECT response_id, revision, work_year, experience_level, employment_type, job_title, salary,
    salary_currency, salary_in_usd AS salary_usd, employee_residence AS employee_country,
    company_location AS company_country, company_size,
    CASE remote_ratio WHEN 0 THEN 'OS' WHEN 50 THEN 'HY' WHEN 100 THEN 'RM' END AS work_mode,
    submitted_at, source_file
  FROM labelled WHERE reason IS NULL
)
