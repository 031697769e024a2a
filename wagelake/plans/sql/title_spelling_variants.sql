WITH t AS (
  SELECT job_title AS raw_title,
    trim(regexp_replace(lower(replace(job_title, 'İ', 'i' || chr(775))), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), ' ') AS job_title
  FROM salary_responses WHERE job_title IS NOT NULL
)
SELECT job_title, CAST(count(DISTINCT raw_title) AS INTEGER) AS spellings, count(*) AS lines
FROM t GROUP BY job_title HAVING count(DISTINCT raw_title) >= 2
