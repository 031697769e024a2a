WITH counted AS (
  SELECT experience_level, salary_usd, count(*) AS rows_at_value FROM salaries_clean GROUP BY 1, 2
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY experience_level ORDER BY salary_usd DESC) AS place FROM counted
)
SELECT experience_level, CAST(place AS INTEGER) AS place, salary_usd, rows_at_value FROM ranked WHERE place <= 3
