WITH years AS (
  SELECT work_year, lag(work_year) OVER (ORDER BY work_year) AS previous_year, count(*) AS rows, exp(avg(ln(salary_usd))) AS typical_usd
  FROM salaries_clean GROUP BY work_year
),
cells AS (
  SELECT work_year, job_title, experience_level, company_country, count(*) AS n, avg(ln(salary_usd)) AS level
  FROM salaries_clean GROUP BY ALL
),
matched AS (
  SELECT y.work_year, count(*) AS matched_cells, sum(old.n * (new.level - old.level)) / sum(old.n) AS d
  FROM years y JOIN cells new ON new.work_year = y.work_year
  JOIN cells old ON old.work_year = y.previous_year AND old.job_title = new.job_title
    AND old.experience_level = new.experience_level AND old.company_country = new.company_country
  GROUP BY y.work_year
)
SELECT y.work_year, y.previous_year, y.rows, y.typical_usd,
  100 * (y.typical_usd / before.typical_usd - 1) AS growth_pct,
  coalesce(m.matched_cells, 0) AS matched_cells, 100 * (exp(m.d) - 1) AS adjusted_growth_pct
FROM years y LEFT JOIN years before ON before.work_year = y.previous_year LEFT JOIN matched m ON m.work_year = y.work_year
