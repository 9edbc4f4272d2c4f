WITH r AS (
  SELECT capture_id, page_number, row_no, captured_at, trim(regexp_replace(issued_date, '[{WS}]+', ' ', 'g')) AS issued_date, trim(regexp_replace(issued_qty, '[{WS}]+', ' ', 'g')) AS issued_qty, trim(regexp_replace(project_id, '[{WS}]+', ' ', 'g')) AS project_id, trim(regexp_replace(project_name, '[{WS}]+', ' ', 'g')) AS project_name, trim(regexp_replace(supplier, '[{WS}]+', ' ', 'g')) AS supplier, trim(regexp_replace(methodology, '[{WS}]+', ' ', 'g')) AS methodology, trim(regexp_replace(durability, '[{WS}]+', ' ', 'g')) AS durability, trim(regexp_replace(project_url, '[{WS}]+', ' ', 'g')) AS project_url, trim(regexp_replace(source_url, '[{WS}]+', ' ', 'g')) AS source_url FROM capture_issuances
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_id, issued_date, issued_qty, project_id, project_name, supplier, methodology, durability ORDER BY page_number, row_no) AS rn FROM r
  ) WHERE rn = 1
), good AS (
  SELECT DISTINCT capture_id, page_number FROM firsts
), cut AS (
  SELECT c.capture_id, min(p.p) AS cut_page
  FROM (SELECT DISTINCT capture_id FROM r) c CROSS JOIN range(1, 102) p(p)
  WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.capture_id = c.capture_id AND g.page_number = p.p)
  GROUP BY c.capture_id
), kept AS (
  SELECT f.* FROM firsts f JOIN cut USING (capture_id) WHERE f.page_number >= 1 AND f.page_number < cut.cut_page
)
SELECT * EXCLUDE (rn, rn2), CASE WHEN regexp_full_match(trim(replace(issued_qty, ',', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(replace(issued_qty, ',', '')) AS DECIMAL(38,6)) END AS issued_qty_value FROM (
  SELECT *, row_number() OVER (PARTITION BY issued_date, issued_qty, project_id, project_name, supplier, methodology, durability ORDER BY captured_at, capture_id, page_number, row_no) AS rn2 FROM kept
) WHERE rn2 = 1
