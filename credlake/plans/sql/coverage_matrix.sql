-- needs: _methodologies, _profiles, _documents, _evidence
SELECT s.source_id, s.source_name, s.access_status, s.primary_formats,
  (SELECT count(*) FROM _methodologies x WHERE x.source_id = s.source_id) AS methodologies,
  (SELECT count(*) FROM _profiles x WHERE x.source_id = s.source_id) AS profiles,
  (SELECT count(*) FROM _documents x WHERE x.source_id = s.source_id) AS documents,
  (SELECT count(*) FROM _evidence x WHERE x.source_id = s.source_id) AS evidence
FROM source_inventory s
