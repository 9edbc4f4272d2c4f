WITH e AS (SELECT CASE WHEN status IS NULL OR status = '' THEN 'Unknown' ELSE status END AS status,
  CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
  CASE WHEN project_type IS NULL OR project_type = '' THEN 'Unknown' ELSE project_type END AS project_type FROM export_projects)
SELECT 'status' AS section, status AS value, count(*) AS projects FROM e GROUP BY status
UNION ALL (SELECT 'country', country, count(*) AS projects FROM e GROUP BY country ORDER BY projects DESC, country LIMIT 10)
UNION ALL (SELECT 'project_type', project_type, count(*) AS projects FROM e GROUP BY project_type ORDER BY projects DESC, project_type LIMIT 10)
