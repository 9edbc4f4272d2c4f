SELECT regexp_replace(gsid, '^[{WS}]+|[{WS}]+$', '', 'g') AS gs_id, poa_gsid, project_name, project_developer_name, status, country,
  project_type, methodology, CASE WHEN regexp_full_match(trim(replace(estimated_annual_credits, ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(replace(estimated_annual_credits, ',', '')) AS DECIMAL(38,6)) END AS estimated_annual_credits,
  programme_of_activities, description, sustainable_development_goals,
  coalesce(regexp_replace(poa_gsid, '^[{WS}]+|[{WS}]+$', '', 'g') <> '', false) AS is_programme_of_activities, coalesce(regexp_replace(methodology, '^[{WS}]+|[{WS}]+$', '', 'g') <> '', false) AS has_methodology,
  coalesce(regexp_replace(description, '^[{WS}]+|[{WS}]+$', '', 'g') <> '', false) AS has_description
FROM export_projects
