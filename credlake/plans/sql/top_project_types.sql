-- needs: _projects
(SELECT 'project_type' AS section, project_type AS value, count(*) AS projects FROM _projects WHERE project_type <> ''
 GROUP BY project_type ORDER BY projects DESC, value LIMIT 20)
UNION ALL
(SELECT 'methodology_name', methodology_name, count(*) AS projects FROM _projects WHERE methodology_name <> ''
 GROUP BY methodology_name ORDER BY projects DESC, methodology_name LIMIT 20)
