-- needs: _methodologies
SELECT source_id, methodology_id, methodology_code, methodology_name, sectoral_scope, project_count FROM _methodologies
