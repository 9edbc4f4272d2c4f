-- needs: _methodologies
SELECT (SELECT count(*) FROM _methodologies) AS methodology_rows, (SELECT source_name FROM _methodologies WHERE source_name <> '' GROUP BY source_name ORDER BY count(*) DESC, source_name LIMIT 1) AS top_source,
  (SELECT count(*) FROM _methodologies WHERE project_count > 0) AS with_projects,
  (SELECT methodology_name FROM _methodologies WHERE project_count IS NOT NULL
   ORDER BY project_count DESC, methodology_name NULLS FIRST LIMIT 1) AS most_linked
