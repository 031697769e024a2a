SELECT response_id, revision, experience_level, salary_usd,
  CASE WHEN count(*) OVER (PARTITION BY experience_level) <= 1 THEN 0.0
       ELSE CAST(rank() OVER (PARTITION BY experience_level ORDER BY salary_usd) - 1 AS DOUBLE)
            / (count(*) OVER (PARTITION BY experience_level) - 1) END AS percent_rank
FROM salaries_clean
