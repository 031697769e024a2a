WITH r AS (SELECT currency, rate_date, usd_per_unit FROM currency_rates WHERE usd_per_unit IS NOT NULL),
c AS (SELECT response_id, revision, salary_currency, salary, CAST(submitted_at AS DATE) AS day FROM salaries_clean)
SELECT c.response_id, c.revision, c.salary_currency, r.rate_date, r.usd_per_unit, c.salary * r.usd_per_unit AS usd_at_submission
FROM c ASOF LEFT JOIN r ON c.salary_currency = r.currency AND c.day >= r.rate_date
