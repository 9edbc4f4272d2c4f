-- needs: _projects, _issuances
SELECT 'projects' AS table_name, 'source_name' AS column_name, source_name AS value, count(*) AS rows FROM _projects WHERE source_name <> '' GROUP BY source_name
UNION ALL
SELECT 'projects' AS table_name, 'country' AS column_name, country AS value, count(*) AS rows FROM _projects WHERE country <> '' GROUP BY country
UNION ALL
SELECT 'projects' AS table_name, 'project_type' AS column_name, project_type AS value, count(*) AS rows FROM _projects WHERE project_type <> '' GROUP BY project_type
UNION ALL
SELECT 'projects' AS table_name, 'methodology_name' AS column_name, methodology_name AS value, count(*) AS rows FROM _projects WHERE methodology_name <> '' GROUP BY methodology_name
UNION ALL
SELECT 'projects' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows FROM _projects WHERE status <> '' GROUP BY status
UNION ALL
SELECT 'issuances' AS table_name, 'source_name' AS column_name, source_name AS value, count(*) AS rows FROM _issuances WHERE source_name <> '' GROUP BY source_name
UNION ALL
SELECT 'issuances' AS table_name, 'methodology_name' AS column_name, methodology_name AS value, count(*) AS rows FROM _issuances WHERE methodology_name <> '' GROUP BY methodology_name
UNION ALL
SELECT 'issuances' AS table_name, 'durability' AS column_name, durability AS value, count(*) AS rows FROM _issuances WHERE durability <> '' GROUP BY durability
UNION ALL
SELECT 'issuances' AS table_name, 'credit_unit' AS column_name, credit_unit AS value, count(*) AS rows FROM _issuances WHERE credit_unit <> '' GROUP BY credit_unit
