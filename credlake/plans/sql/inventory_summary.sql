SELECT 'priority' AS section, NULLIF(priority, '') AS value, count(*) AS sources FROM source_inventory GROUP BY 2
UNION ALL
SELECT 'recommended_next_action', NULLIF(recommended_next_action, ''), count(*) FROM source_inventory GROUP BY 2
ORDER BY section, sources DESC, value NULLS FIRST
