-- needs: _projects
SELECT 'source_id' AS column_name, count(*) FILTER (WHERE source_id IS NULL OR CAST(source_id AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'source_name' AS column_name, count(*) FILTER (WHERE source_name IS NULL OR CAST(source_name AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'source_project_id' AS column_name, count(*) FILTER (WHERE source_project_id IS NULL OR CAST(source_project_id AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'project_name' AS column_name, count(*) FILTER (WHERE project_name IS NULL OR CAST(project_name AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL OR CAST(country AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL OR CAST(status AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'project_type' AS column_name, count(*) FILTER (WHERE project_type IS NULL OR CAST(project_type AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'methodology_name' AS column_name, count(*) FILTER (WHERE methodology_name IS NULL OR CAST(methodology_name AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'developer_or_supplier' AS column_name, count(*) FILTER (WHERE developer_or_supplier IS NULL OR CAST(developer_or_supplier AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'estimated_annual_credits' AS column_name, count(*) FILTER (WHERE estimated_annual_credits IS NULL OR CAST(estimated_annual_credits AS VARCHAR) = '') AS missing_values FROM _projects
UNION ALL
SELECT 'project_url' AS column_name, count(*) FILTER (WHERE project_url IS NULL OR CAST(project_url AS VARCHAR) = '') AS missing_values FROM _projects
ORDER BY missing_values DESC, column_name
