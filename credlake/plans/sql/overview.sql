-- needs: _projects, _issuances, _methodologies, _documents, _links, _profiles, _evidence
SELECT (SELECT count(*) FROM _projects) AS projects, (SELECT count(*) FROM _issuances) AS issuances,
  (SELECT count(*) FROM _methodologies) AS methodologies, (SELECT count(*) FROM _documents) AS documents,
  (SELECT count(*) FROM _links) AS links, (SELECT count(*) FROM _profiles) AS profiles,
  (SELECT count(*) FROM _evidence) AS evidence,
  (SELECT count(DISTINCT source_name) FROM (SELECT source_name FROM _projects UNION ALL SELECT source_name FROM _issuances) WHERE source_name <> '') AS sources,
  (SELECT count(DISTINCT country) FROM _projects WHERE country <> '') AS countries,
  (SELECT count(DISTINCT project_type) FROM _projects WHERE project_type <> '') AS project_types,
  (SELECT CAST(coalesce(sum(issued_quantity), 0) AS DECIMAL(38,6)) FROM _issuances) AS total_quantity
