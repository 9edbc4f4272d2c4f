-- needs: _projects, _registry_issuances
WITH issued AS (
  SELECT 'jcm_mn' AS source_id, reference_no AS source_project_id, CAST(issuance_date AS DATE) AS issued, issued_amount AS quantity
  FROM ledger_records
  UNION ALL
  SELECT 'puro_earth', project_id, CAST(coalesce(
      CASE WHEN regexp_full_match(trim(issued_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(issued_date), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(trim(issued_date), '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(trim(issued_date), '%d %b %Y') END) AS DATE),
    issued_qty_value
  FROM _registry_issuances
), keys AS (
  SELECT source_id, source_project_id, bool_or(listed) AS listed FROM (
    SELECT source_id, source_project_id, true AS listed FROM _projects UNION ALL SELECT source_id, source_project_id, false FROM issued)
  WHERE trim(regexp_replace(source_project_id, '[{WS}]+', ' ', 'g')) <> '' GROUP BY ALL
), record AS (
  SELECT k.source_id, k.source_project_id, listed, count(i.source_id) AS issuances,
    CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,6)) AS total_quantity, min(issued) AS first_issue, max(issued) AS last_issue,
    count(DISTINCT year(issued)) AS active_years
  FROM keys k LEFT JOIN issued i ON i.source_id = k.source_id AND i.source_project_id = k.source_project_id
  GROUP BY ALL
)
SELECT *, CAST(total_quantity AS DOUBLE) * 100 / nullif(CAST(sum(total_quantity) OVER (PARTITION BY source_id) AS DOUBLE), 0) AS share_pct
FROM record
