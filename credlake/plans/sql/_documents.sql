SELECT 'jcm_mn' AS source_id, 'JCM Mongolia-Japan' AS source_name,
  'jcm_mn:' || CAST(pos AS VARCHAR) || ':' || coalesce(document_title, '') AS document_id,
  NULLIF(CAST(document_title AS VARCHAR), '') AS document_title, NULLIF(CAST(category AS VARCHAR), '') AS document_category, NULLIF(CAST(section AS VARCHAR), '') AS document_type,
  NULLIF(CAST(file_format AS VARCHAR), '') AS file_format, NULLIF(CAST(file_url AS VARCHAR), '') AS document_url, NULLIF(CAST(source_url AS VARCHAR), '') AS source_url,
  NULLIF(CAST(host_country AS VARCHAR), '') AS related_entity, 'Parsed from JCM Mongolia-Japan rules/forms listing' AS notes
FROM (SELECT *, row_number() OVER () - 1 AS pos FROM rules_forms)
UNION ALL
SELECT 'puro_earth', 'Puro Earth', 'puro_earth:recon:' || page_name,
  array_to_string(list_transform(string_split(replace(page_name, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' '),
  CASE page_name WHEN 'registry_home' THEN 'registry overview' ELSE 'methodologies, methodology documents' END,
  'source reconnaissance page', 'HTML', url, url, 'Puro Earth',
  concat_ws('; ',
    CASE WHEN regexp_matches(html, '(?i)<table[\s>]') THEN 'HTML tables present' ELSE 'No HTML tables found' END,
    CASE WHEN regexp_matches(html, '(?i)<[a-z][^>]*\sid=["'']?(__next|root)["''\s>]') THEN 'page may be JavaScript-rendered' END,
    CASE WHEN len(list_filter(regexp_extract_all(html, '(?i)<a\s[^>]*href=["'']([^"'']*)', 1),
      lambda h: trim(h) <> '' AND NOT regexp_matches(trim(h), '(?i)^(#|javascript:|mailto:|tel:)'))) = 0
      THEN 'no useful links found in static HTML' END)
FROM (SELECT page_name, first(url ORDER BY captured_at, page_id) AS url,
        first(coalesce(html, '') ORDER BY captured_at, page_id) AS html
      FROM page_snapshots WHERE page_name IN ('document_library', 'registry_home') GROUP BY page_name)
UNION ALL
SELECT 'puro_earth', 'Puro Earth', 'puro_earth:access_note:' || CAST(pos AS VARCHAR) || ':' || listed,
  'Dynamic access note: ' || listed, 'registry access notes', 'access note', 'CSV note', url, url, listed,
  CASE WHEN trim(coalesce(html, '')) = '' THEN 'missing saved snapshot' ELSE 'saved snapshot scan' END
FROM (SELECT *, row_number() OVER (ORDER BY page_id) - 1 AS pos, replace(page_name, 'registry_', '') AS listed FROM page_snapshots
      WHERE page_name IN ('registry_projects', 'registry_issuances', 'capture_issuances'))
WHERE page_name <> 'capture_issuances'
