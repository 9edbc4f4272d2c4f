-- needs: _methodologies, _documents
SELECT m.source_id, m.methodology_id, m.methodology_code, m.methodology_name, d.document_id, d.document_title,
  CASE WHEN bool_or(coalesce(lower(regexp_replace(m.methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g')) <> '' AND contains(lower(d.document_title), lower(regexp_replace(m.methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g'))), false))
       THEN 'code' ELSE 'name' END AS matched_on
FROM (SELECT DISTINCT source_id, methodology_id, methodology_code, methodology_name FROM _methodologies) m
JOIN _documents d ON d.source_id = m.source_id
WHERE coalesce(lower(regexp_replace(m.methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g')) <> '' AND contains(lower(d.document_title), lower(regexp_replace(m.methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g'))), false)
   OR coalesce(length(lower(regexp_replace(m.methodology_name, '^[{WS}]+|[{WS}]+$', '', 'g'))) >= 10 AND contains(lower(d.document_title), lower(regexp_replace(m.methodology_name, '^[{WS}]+|[{WS}]+$', '', 'g'))), false)
GROUP BY ALL
