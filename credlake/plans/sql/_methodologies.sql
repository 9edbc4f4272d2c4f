-- needs: _export, _registry_projects
SELECT 'jcm_mn' AS source_id, 'JCM Mongolia-Japan' AS source_name, NULLIF(CAST(methodology_code AS VARCHAR), '') AS methodology_id,
  NULLIF(CAST(methodology_code AS VARCHAR), '') AS methodology_code, NULLIF(CAST(title AS VARCHAR), '') AS methodology_name, NULLIF(CAST(status AS VARCHAR), '') AS status,
  NULLIF(CAST(latest_version AS VARCHAR), '') AS version, approval_date, NULLIF(CAST(sectoral_scope AS VARCHAR), '') AS sectoral_scope,
  CAST(NULL AS BIGINT) AS project_count, NULLIF(CAST(source_url AS VARCHAR), '') AS source_url,
  'Parsed from JCM Mongolia-Japan methodology listing' AS notes
FROM host_methodologies
UNION ALL
SELECT 'gold_standard', 'Gold Standard', methodology, NULL, methodology, NULL, NULL, NULL, NULL, count(*), NULL,
  'Distinct methodology labels from Gold Standard project export'
FROM _export WHERE methodology <> '' GROUP BY methodology
UNION ALL
SELECT 'puro_earth', 'Puro Earth', methodology, NULL, methodology, NULL, NULL, NULL, NULL, count(*),
  first(source_url ORDER BY captured_at, capture_id, page_number, row_no),
  'Distinct methodology labels from Puro Earth registry projects'
FROM _registry_projects WHERE methodology <> '' GROUP BY methodology
