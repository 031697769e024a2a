WITH yr AS (
  SELECT currency, year(rate_date) AS rate_year, avg(usd_per_unit) AS rate
  FROM currency_rates WHERE usd_per_unit IS NOT NULL GROUP BY 1, 2
),
expected AS (
  SELECT c.*, c.salary * yr.rate AS usd,
    coalesce(c.salary_usd = c.salary AND abs(c.salary_usd - c.salary * yr.rate) > 0.10 * (c.salary * yr.rate), false) AS repaired
  FROM salaries_clean c LEFT JOIN yr ON c.salary_currency = yr.currency AND c.work_year = yr.rate_year
)
SELECT response_id, revision, work_year, experience_level, employment_type, job_title, salary, salary_currency,
  CASE WHEN repaired THEN greatest(CAST(round(usd) AS BIGINT), 1) ELSE salary_usd END AS salary_usd,
  employee_country, company_country, company_size, work_mode, salary_usd AS delivered_usd, repaired
FROM expected
