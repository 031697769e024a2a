SELECT experience_level,
  avg(salary_usd) FILTER (WHERE work_mode = 'OS') AS os_average,
  avg(salary_usd) FILTER (WHERE work_mode = 'HY') AS hy_average,
  avg(salary_usd) FILTER (WHERE work_mode = 'RM') AS rm_average
FROM salaries_clean GROUP BY experience_level
