WITH batches AS (
  SELECT *, year(submitted_at) AS batch FROM salaries_clean WHERE year(submitted_at) IN (2024, 2025)
),
ranked AS (
  SELECT batch, salary_usd, row_number() OVER (PARTITION BY batch ORDER BY salary_usd DESC) AS place FROM batches
),
records AS (
  SELECT batch, 'average_salary_by_experience' AS result, experience_level AS record, avg(salary_usd) AS usd FROM batches GROUP BY ALL
  UNION ALL SELECT batch, 'average_salary_by_job_title', job_title, avg(salary_usd) FROM batches GROUP BY ALL
  UNION ALL SELECT batch, 'max_salary', '1', max(salary_usd) FROM batches GROUP BY ALL
  UNION ALL SELECT batch, 'min_salary', '1', min(salary_usd) FROM batches GROUP BY ALL
  UNION ALL SELECT batch, 'top_salaries', CAST(place AS VARCHAR), salary_usd FROM ranked WHERE place <= 10
),
both_batches AS (
  SELECT result, record, max(usd) FILTER (WHERE batch = 2024) AS old_usd, max(usd) FILTER (WHERE batch = 2025) AS new_usd
  FROM records GROUP BY ALL
)
SELECT result, record,
  CASE WHEN old_usd IS NULL THEN 'added' WHEN new_usd IS NULL THEN 'removed' ELSE 'changed' END AS change, old_usd, new_usd
FROM both_batches
WHERE old_usd IS NULL OR new_usd IS NULL
  OR abs(new_usd - old_usd) > CASE WHEN result LIKE 'average%' THEN 1e-9 * old_usd ELSE 0 END
