-- needs: _documents
SELECT (SELECT count(*) FROM _documents) AS document_rows, (SELECT source_name FROM _documents WHERE source_name <> '' GROUP BY source_name ORDER BY count(*) DESC, source_name LIMIT 1) AS top_source,
  (SELECT document_type FROM _documents WHERE document_type <> '' GROUP BY document_type ORDER BY count(*) DESC, document_type LIMIT 1) AS top_document_type
