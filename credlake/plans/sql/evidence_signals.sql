-- needs: _evidence
SELECT evidence_stage, count(*) AS documents, (SELECT count(*) FROM _evidence) AS all_rows,
  (SELECT count(DISTINCT evidence_stage) FROM _evidence WHERE evidence_stage <> '') AS stages,
  (SELECT count(DISTINCT source_name) FROM _evidence WHERE source_name <> '') AS sources
FROM _evidence GROUP BY evidence_stage ORDER BY documents DESC, evidence_stage
