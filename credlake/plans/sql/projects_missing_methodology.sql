-- needs: _projects
SELECT source_id, source_project_id, project_name, country, methodology_name, project_url FROM _projects
WHERE methodology_name IS NULL OR methodology_name = ''
