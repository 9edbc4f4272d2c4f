-- needs: _registry_projects
SELECT project_id, project_name, supplier, methodology, country, project_url, capture_id, page_number, source_url
FROM _registry_projects
