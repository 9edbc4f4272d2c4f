-- needs: _projects, _issuances
WITH c AS (
  SELECT 'duplicate_project_rows' AS "check", (SELECT count(*) FROM _projects p WHERE p.source_project_id <> '' AND
    (SELECT count(*) FROM _projects q WHERE q.source_id = p.source_id AND q.source_project_id = p.source_project_id) > 1) AS violations
  UNION ALL SELECT 'unmatched_issuances', (SELECT count(*) FROM _issuances i WHERE NOT EXISTS (SELECT 1 FROM _projects p
    WHERE p.source_id IS NOT DISTINCT FROM i.source_id AND p.source_project_id IS NOT DISTINCT FROM i.source_project_id))
  UNION ALL SELECT 'missing_methodology', (SELECT count(*) FROM _projects WHERE methodology_name IS NULL OR methodology_name = '')
  UNION ALL SELECT 'missing_issuance_core_fields', (SELECT count(*) FROM _issuances WHERE issuance_date IS NULL OR issuance_date = '' OR issued_quantity IS NULL)
  UNION ALL SELECT 'blank_project_url', (SELECT count(*) FROM _projects WHERE project_url IS NULL OR project_url = '')
  UNION ALL SELECT 'blank_credit_unit', (SELECT count(*) FROM _issuances WHERE credit_unit IS NULL OR credit_unit = '')
)
SELECT "check", violations, violations = 0 AS passed FROM c
