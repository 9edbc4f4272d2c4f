-- needs: _export, _registry_projects
SELECT 'jcm_mn' AS source_id, 'JCM Mongolia-Japan' AS source_name, NULLIF(CAST(reference_no AS VARCHAR), '') AS source_project_id,
  NULLIF(CAST(project_title AS VARCHAR), '') AS project_name, NULLIF(CAST(host_country AS VARCHAR), '') AS country, NULLIF(CAST(status AS VARCHAR), '') AS status,
  CAST(NULL AS VARCHAR) AS project_type, NULLIF(CAST(methodology_title AS VARCHAR), '') AS methodology_name,
  NULLIF(CAST(host_country_participant AS VARCHAR), '') AS developer_or_supplier, CAST(NULL AS DECIMAL(38,6)) AS estimated_annual_credits,
  NULLIF(CAST(source_url AS VARCHAR), '') AS project_url
FROM host_projects
UNION ALL
SELECT 'gold_standard', 'Gold Standard', NULLIF(CAST(gs_id AS VARCHAR), ''), NULLIF(CAST(project_name AS VARCHAR), ''), NULLIF(CAST(country AS VARCHAR), ''), NULLIF(CAST(status AS VARCHAR), ''),
  NULLIF(CAST(project_type AS VARCHAR), ''), NULLIF(CAST(methodology AS VARCHAR), ''), NULLIF(CAST(project_developer_name AS VARCHAR), ''), estimated_annual_credits,
  CASE WHEN regexp_replace(gs_id, '^[{WS}]+|[{WS}]+$', '', 'g') <> '' THEN 'https://registry.goldstandard.org/projects/details/' || regexp_replace(gs_id, '^[{WS}]+|[{WS}]+$', '', 'g') END
FROM _export
UNION ALL
SELECT 'puro_earth', 'Puro Earth', NULLIF(CAST(project_id AS VARCHAR), ''), NULLIF(CAST(project_name AS VARCHAR), ''), NULLIF(CAST(country AS VARCHAR), ''), NULL, NULL,
  NULLIF(CAST(methodology AS VARCHAR), ''), NULLIF(CAST(supplier AS VARCHAR), ''), NULL, NULLIF(CAST(project_url AS VARCHAR), '')
FROM _registry_projects
