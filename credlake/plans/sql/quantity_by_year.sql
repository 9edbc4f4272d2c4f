-- needs: _issuances
SELECT credit_unit, CAST(year(coalesce(
    CASE WHEN regexp_full_match(trim(issuance_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(issuance_date), '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(trim(issuance_date), '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(trim(issuance_date), '%d %b %Y') END)) AS INTEGER) AS year,
  CAST(coalesce(sum(issued_quantity), 0) AS DECIMAL(38,6)) AS total_quantity, count(*) AS issuance_rows
FROM _issuances GROUP BY ALL ORDER BY credit_unit, year NULLS LAST
