-- needs: _projects
SELECT (SELECT count(*) FROM _projects) AS project_rows, (SELECT source_name FROM _projects WHERE source_name <> '' GROUP BY source_name ORDER BY count(*) DESC, source_name LIMIT 1) AS top_source,
  (SELECT country FROM _projects WHERE country <> '' GROUP BY country ORDER BY count(*) DESC, country LIMIT 1) AS top_country, (SELECT methodology_name FROM _projects WHERE methodology_name <> '' GROUP BY methodology_name ORDER BY count(*) DESC, methodology_name LIMIT 1) AS top_methodology,
  (SELECT count(*) FROM _projects WHERE methodology_name IS NULL OR methodology_name = '') AS missing_methodology
