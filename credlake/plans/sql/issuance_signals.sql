-- needs: _issuances
SELECT (SELECT count(*) FROM _issuances) AS issuance_rows,
  (SELECT CAST(coalesce(sum(issued_quantity), 0) AS DECIMAL(38,6)) FROM _issuances) AS total_quantity,
  (SELECT source_name FROM _issuances WHERE source_name <> '' GROUP BY source_name ORDER BY coalesce(sum(issued_quantity), 0) DESC, source_name LIMIT 1) AS top_source_by_quantity, (SELECT methodology_name FROM _issuances WHERE methodology_name <> '' GROUP BY methodology_name ORDER BY coalesce(sum(issued_quantity), 0) DESC, methodology_name LIMIT 1) AS top_methodology_by_quantity,
  (SELECT count(*) FROM _issuances WHERE issuance_date IS NULL OR issuance_date = '' OR issued_quantity IS NULL) AS incomplete_rows
