WITH c AS (SELECT work_year, salary_currency, count(*) AS responses FROM salaries_clean GROUP BY 1, 2)
SELECT work_year, salary_currency, responses, responses / sum(responses) OVER (PARTITION BY work_year) AS share FROM c
