-- needs: _issuances
SELECT credit_unit, durability, CAST(coalesce(sum(issued_quantity), 0) AS DECIMAL(38,6)) AS total_quantity
FROM _issuances WHERE durability <> '' GROUP BY credit_unit, durability ORDER BY total_quantity DESC, credit_unit, durability
