-- needs: _documents
SELECT 'jcm_mn' AS source_id, 'JCM Mongolia-Japan' AS source_name, CASE
    WHEN contains(t, 'sustainable development') OR contains(t, 'sdip') THEN 'sustainable_development'
    WHEN contains(t, 'methodology') OR contains(t, 'reference emissions') THEN 'methodology_approval'
    WHEN contains(t, 'validation') OR contains(t, 'third-party entity') THEN 'validation'
    WHEN contains(t, 'monitoring') THEN 'monitoring'
    WHEN contains(t, 'verification') THEN 'verification'
    WHEN contains(t, 'issuance') AND NOT contains(t, 'withdrawal') THEN 'issuance'
    WHEN contains(t, 'allocation') THEN 'credit_allocation'
    WHEN contains(t, 'withdrawal') OR contains(t, 'change') OR contains(t, 'revision') OR contains(t, 'modalities of communication') THEN 'withdrawal_or_change'
    WHEN contains(t, 'project design document') OR contains(t, 'pdd') OR contains(t, 'registration') THEN 'project_design'
    ELSE 'other' END AS evidence_stage,
  NULLIF(CASE WHEN file_format IS NULL OR file_format = '' THEN coalesce(document_title, '')
       ELSE coalesce(document_title, '') || ' (' || file_format || ')' END, '') AS evidence_document_type,
  NULLIF(CAST(document_title AS VARCHAR), '') AS document_title, NULLIF(CAST(file_url AS VARCHAR), '') AS document_url,
  'Seeded from JCM rules/forms title; PDF/DOCX contents not parsed' AS relevance_note
FROM (SELECT *, lower(coalesce(document_title, '')) AS t FROM rules_forms)
UNION ALL
SELECT 'puro_earth', 'Puro Earth', 'methodology_approval', document_type, document_title, document_url,
  'Seeded from Puro document-library/reconnaissance title only; contents not parsed'
FROM _documents
WHERE source_id = 'puro_earth' AND (
  coalesce(contains(lower(document_title), 'methodolog'), false) OR coalesce(contains(lower(document_title), 'document library'), false)
  OR coalesce(contains(lower(document_category), 'methodolog'), false) OR coalesce(contains(lower(document_category), 'document'), false)
  OR coalesce(contains(lower(document_url), 'document-library'), false))
