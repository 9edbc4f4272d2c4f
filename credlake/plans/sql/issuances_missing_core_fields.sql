-- needs: _issuances
SELECT source_id, source_project_id, project_name, issuance_date, issued_quantity, credit_unit FROM _issuances
WHERE issuance_date IS NULL OR issuance_date = '' OR issued_quantity IS NULL
