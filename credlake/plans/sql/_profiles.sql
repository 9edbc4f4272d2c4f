-- needs: _methodologies, _links, _documents, _mentions
WITH bn AS (SELECT source_id, methodology_name AS k, count(*) AS n,
    count(DISTINCT CASE WHEN country <> '' THEN country END) AS countries,
    first(project_name ORDER BY source_project_id NULLS FIRST, project_name NULLS FIRST, project_url NULLS FIRST) AS ex_name,
    first(project_url ORDER BY source_project_id NULLS FIRST, project_name NULLS FIRST, project_url NULLS FIRST) AS ex_url
  FROM _links WHERE methodology_name IS NOT NULL AND regexp_replace(methodology_name, '^[{WS}]+|[{WS}]+$', '', 'g') <> '' GROUP BY source_id, methodology_name), bc AS (SELECT source_id, methodology_code AS k, count(*) AS n,
    count(DISTINCT CASE WHEN country <> '' THEN country END) AS countries,
    first(project_name ORDER BY source_project_id NULLS FIRST, project_name NULLS FIRST, project_url NULLS FIRST) AS ex_name,
    first(project_url ORDER BY source_project_id NULLS FIRST, project_name NULLS FIRST, project_url NULLS FIRST) AS ex_url
  FROM _links WHERE methodology_code IS NOT NULL AND regexp_replace(methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g') <> '' GROUP BY source_id, methodology_code),
dc AS (SELECT source_id, methodology_code, methodology_name, count(DISTINCT document_id) AS docs FROM _mentions GROUP BY ALL),
j AS (
  SELECT m.*, CASE WHEN bn.n IS NOT NULL THEN bn.n ELSE bc.n END AS n,
    CASE WHEN bn.n IS NOT NULL THEN bn.countries ELSE bc.countries END AS countries,
    CASE WHEN bn.n IS NOT NULL THEN bn.ex_name ELSE bc.ex_name END AS ex_name,
    CASE WHEN bn.n IS NOT NULL THEN bn.ex_url ELSE bc.ex_url END AS ex_url,
    coalesce(dc.docs, 0) AS docs
  FROM _methodologies m
  LEFT JOIN bn ON bn.source_id = m.source_id AND bn.k = m.methodology_name
  LEFT JOIN bc ON bc.source_id = m.source_id AND bc.k = m.methodology_code AND regexp_replace(m.methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g') <> ''
  LEFT JOIN dc ON dc.source_id = m.source_id AND dc.methodology_code IS NOT DISTINCT FROM m.methodology_code
    AND dc.methodology_name IS NOT DISTINCT FROM m.methodology_name
)
SELECT source_id, source_name, methodology_name, methodology_code, version,
  CAST(coalesce(n, 0) AS BIGINT) AS related_projects_count, CAST(docs AS BIGINT) AS related_documents_count,
  CAST(coalesce(countries, 0) AS BIGINT) AS countries_count, ex_name AS example_project_name, ex_url AS example_project_url,
  NULLIF(regexp_replace(CASE WHEN docs = 0 THEN coalesce(trim(notes), '') || '; no clear methodology-specific document match'
                              ELSE coalesce(trim(notes), '') END, '^[; ]+|[; ]+$', '', 'g'), '') AS notes
FROM j
