-- needs: _registry_issuances
SELECT issued_date, issued_qty, project_id, project_name, supplier, methodology, durability, issued_qty_value,
  project_url, capture_id, page_number, source_url
FROM _registry_issuances
