-- needs: _issuances
SELECT credit_unit, methodology_name, CAST(coalesce(sum(issued_quantity), 0) AS DECIMAL(38,6)) AS total_quantity, count(*) AS issuance_rows
FROM _issuances WHERE methodology_name <> '' GROUP BY credit_unit, methodology_name ORDER BY total_quantity DESC, credit_unit, methodology_name
