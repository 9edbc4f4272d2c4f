-- needs: _profiles
SELECT source_id, methodology_name, methodology_code, related_projects_count, countries_count, related_documents_count
FROM _profiles ORDER BY related_projects_count DESC, source_id, methodology_name LIMIT 25
