-- needs: _projects
SELECT source_id, source_name, methodology_name,
  CASE WHEN source_id = 'jcm_mn' THEN NULLIF(regexp_extract(methodology_name, '\bMN_AM\d+\b'), '') END AS methodology_code,
  source_project_id, project_name, country, project_url
FROM _projects WHERE regexp_replace(methodology_name, '^[{WS}]+|[{WS}]+$', '', 'g') <> ''
