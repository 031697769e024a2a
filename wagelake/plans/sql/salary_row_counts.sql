SELECT 'read' AS stage, CAST(count(*) AS BIGINT) AS rows FROM labelled
UNION ALL SELECT 'complete', CAST(count(*) FILTER (WHERE reason IS NULL OR reason <> 'missing') AS BIGINT) FROM labelled
UNION ALL SELECT 'allowed', CAST(count(*) FILTER (WHERE reason IS NULL OR reason IN ('not_positive', 'future_year')) AS BIGINT) FROM labelled
UNION ALL SELECT 'positive', CAST(count(*) FILTER (WHERE reason IS NULL OR reason = 'future_year') AS BIGINT) FROM labelled
UNION ALL SELECT 'current', CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) FROM labelled
