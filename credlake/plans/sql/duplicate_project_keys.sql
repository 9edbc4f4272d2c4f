-- needs: _projects
SELECT source_id, source_project_id, count(*) AS duplicate_rows FROM _projects WHERE source_project_id <> ''
GROUP BY source_id, source_project_id HAVING count(*) > 1 ORDER BY duplicate_rows DESC, source_id, source_project_id
