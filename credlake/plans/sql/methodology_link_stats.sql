-- needs: _links
SELECT 'name' AS match, source_id, methodology_name AS label, count(*) AS link_rows, count(DISTINCT coalesce(country, '')) AS countries
FROM _links GROUP BY source_id, methodology_name
UNION ALL
SELECT 'code', source_id, methodology_code, count(*), count(DISTINCT coalesce(country, ''))
FROM _links WHERE regexp_replace(methodology_code, '^[{WS}]+|[{WS}]+$', '', 'g') <> '' GROUP BY source_id, methodology_code
