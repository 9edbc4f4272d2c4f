-- needs: _projects
SELECT source_name, count(*) AS project_rows FROM _projects GROUP BY source_name ORDER BY project_rows DESC, source_name
