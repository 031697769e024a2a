WITH yr AS (
  SELECT currency, year(rate_date) AS rate_year, avg(usd_per_unit) AS rate
  FROM currency_rates WHERE usd_per_unit IS NOT NULL GROUP BY 1, 2
)
SELECT c.response_id, c.revision, c.salary_currency, c.salary, c.salary_usd,
  c.salary * yr.rate AS expected_usd, c.salary_usd / (c.salary * yr.rate) - 1 AS deviation
FROM salaries_clean c JOIN yr ON c.salary_currency = yr.currency AND c.work_year = yr.rate_year
WHERE abs(c.salary_usd - c.salary * yr.rate) > 0.10 * (c.salary * yr.rate)
