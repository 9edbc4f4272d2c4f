-- needs: _issuances
SELECT credit_unit, country, CAST(coalesce(sum(issued_quantity), 0) AS DECIMAL(38,6)) AS total_quantity
FROM _issuances WHERE country <> '' GROUP BY credit_unit, country ORDER BY total_quantity DESC, credit_unit, country
