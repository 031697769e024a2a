SELECT 'work_year' AS column_name, CAST(count(*) FILTER (WHERE work_year IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(work_year, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(count(*) FILTER (WHERE work_year IS NOT NULL AND NOT coalesce(regexp_full_match(trim(work_year, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(work_year, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'experience_level' AS column_name, CAST(count(*) FILTER (WHERE experience_level IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(experience_level, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'employment_type' AS column_name, CAST(count(*) FILTER (WHERE employment_type IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(employment_type, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'job_title' AS column_name, CAST(count(*) FILTER (WHERE job_title IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(job_title, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'salary' AS column_name, CAST(count(*) FILTER (WHERE salary IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(salary, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(count(*) FILTER (WHERE salary IS NOT NULL AND NOT coalesce(regexp_full_match(trim(salary, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(salary, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) IS NOT NULL, false)) AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'salary_currency' AS column_name, CAST(count(*) FILTER (WHERE salary_currency IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(salary_currency, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'salary_in_usd' AS column_name, CAST(count(*) FILTER (WHERE salary_in_usd IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(salary_in_usd, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(count(*) FILTER (WHERE salary_in_usd IS NOT NULL AND NOT coalesce(regexp_full_match(trim(salary_in_usd, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(salary_in_usd, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) IS NOT NULL, false)) AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'employee_residence' AS column_name, CAST(count(*) FILTER (WHERE employee_residence IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(employee_residence, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'remote_ratio' AS column_name, CAST(count(*) FILTER (WHERE remote_ratio IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(remote_ratio, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(count(*) FILTER (WHERE remote_ratio IS NOT NULL AND NOT coalesce(regexp_full_match(trim(remote_ratio, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+') AND try_cast(trim(remote_ratio, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'company_location' AS column_name, CAST(count(*) FILTER (WHERE company_location IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(company_location, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
UNION ALL
SELECT 'company_size' AS column_name, CAST(count(*) FILTER (WHERE company_size IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_matches(company_size, '^[ \t\r\n\x{a0}]|[ \t\r\n\x{a0}]$')) AS BIGINT) AS padded,
  CAST(NULL AS BIGINT) AS unparsable
FROM raw_lines
