-- needs: _projects
SELECT source_id, source_project_id, project_name, country, methodology_name, developer_or_supplier, project_url
FROM _projects
ORDER BY source_id NULLS FIRST, source_project_id NULLS FIRST, project_name NULLS FIRST, source_name NULLS FIRST,
  country NULLS FIRST, status NULLS FIRST, project_type NULLS FIRST, methodology_name NULLS FIRST,
  developer_or_supplier NULLS FIRST, estimated_annual_credits NULLS FIRST, project_url NULLS FIRST
