-- needs: _registry_issuances, _registry_projects
SELECT 'jcm_mn' AS source_id, 'JCM Mongolia-Japan' AS source_name, NULLIF(CAST(l.reference_no AS VARCHAR), '') AS source_project_id,
  NULLIF(CAST(l.project_title AS VARCHAR), '') AS project_name, strftime(l.issuance_date, '%Y-%m-%d') AS issuance_date,
  CAST(l.issued_amount AS DECIMAL(38,6)) AS issued_quantity, 'JCM credit' AS credit_unit,
  NULLIF(CAST(h.methodology_title AS VARCHAR), '') AS methodology_name, CAST(NULL AS VARCHAR) AS durability, NULLIF(CAST(l.country AS VARCHAR), '') AS country,
  NULLIF(CAST(l.source_url AS VARCHAR), '') AS source_url
FROM ledger_records l LEFT JOIN host_projects h ON l.reference_no IS NOT DISTINCT FROM h.reference_no
UNION ALL
SELECT 'puro_earth', 'Puro Earth', NULLIF(CAST(i.project_id AS VARCHAR), ''), NULLIF(CAST(i.project_name AS VARCHAR), ''), NULLIF(CAST(i.issued_date AS VARCHAR), ''),
  i.issued_qty_value, 'CORC', NULLIF(CAST(i.methodology AS VARCHAR), ''), NULLIF(CAST(i.durability AS VARCHAR), ''), NULLIF(CAST(p.country AS VARCHAR), ''), NULLIF(CAST(i.source_url AS VARCHAR), '')
FROM _registry_issuances i LEFT JOIN _registry_projects p ON i.project_id IS NOT DISTINCT FROM p.project_id
