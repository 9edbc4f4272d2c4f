-- needs: _methodologies
SELECT source_id, methodology_id, methodology_name, project_count FROM _methodologies WHERE project_count IS NOT NULL
ORDER BY project_count DESC, source_id, methodology_id LIMIT 20
