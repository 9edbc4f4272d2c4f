WITH r_projects AS (SELECT capture_id, page_number, row_no, trim(regexp_replace(project_id, '[{WS}]+', ' ', 'g')) AS project_id, trim(regexp_replace(project_name, '[{WS}]+', ' ', 'g')) AS project_name, trim(regexp_replace(supplier, '[{WS}]+', ' ', 'g')) AS supplier, trim(regexp_replace(methodology, '[{WS}]+', ' ', 'g')) AS methodology, trim(regexp_replace(country, '[{WS}]+', ' ', 'g')) AS country FROM capture_projects),
f_projects AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY capture_id, project_id, project_name, supplier, methodology, country ORDER BY page_number, row_no) AS rn FROM r_projects) WHERE rn = 1),
r_issuances AS (SELECT capture_id, page_number, row_no, trim(regexp_replace(issued_date, '[{WS}]+', ' ', 'g')) AS issued_date, trim(regexp_replace(issued_qty, '[{WS}]+', ' ', 'g')) AS issued_qty, trim(regexp_replace(project_id, '[{WS}]+', ' ', 'g')) AS project_id, trim(regexp_replace(project_name, '[{WS}]+', ' ', 'g')) AS project_name, trim(regexp_replace(supplier, '[{WS}]+', ' ', 'g')) AS supplier, trim(regexp_replace(methodology, '[{WS}]+', ' ', 'g')) AS methodology, trim(regexp_replace(durability, '[{WS}]+', ' ', 'g')) AS durability FROM capture_issuances),
f_issuances AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY capture_id, issued_date, issued_qty, project_id, project_name, supplier, methodology, durability ORDER BY page_number, row_no) AS rn FROM r_issuances) WHERE rn = 1)
SELECT 'projects' AS kind, capture_id, max_page, stop_page,
  CAST(CASE WHEN stop_page IS NOT NULL THEN stop_page - 1 ELSE least(max_page, 50) END AS INTEGER) AS last_kept_page,
  kept_rows,
  CASE WHEN stop_page IS NOT NULL AND NOT present THEN 'missing_page' WHEN stop_page IS NOT NULL THEN 'no_new_rows'
       WHEN max_page > 50 THEN 'page_limit' ELSE 'end' END AS stop_reason
FROM (
  SELECT c.capture_id, c.max_page,
    CAST(CASE WHEN cut.cut_page <= least(50, c.max_page) THEN cut.cut_page END AS INTEGER) AS stop_page,
    EXISTS (SELECT 1 FROM r_projects x WHERE x.capture_id = c.capture_id AND x.page_number = cut.cut_page) AS present,
    (SELECT count(*) FROM f_projects f WHERE f.capture_id = c.capture_id AND f.page_number >= 1 AND f.page_number < cut.cut_page) AS kept_rows
  FROM (SELECT capture_id, max(page_number) AS max_page FROM r_projects GROUP BY capture_id) c
  JOIN (SELECT c.capture_id, min(p.p) AS cut_page FROM (SELECT DISTINCT capture_id FROM r_projects) c CROSS JOIN range(1, 52) p(p)
        WHERE NOT EXISTS (SELECT 1 FROM f_projects g WHERE g.capture_id = c.capture_id AND g.page_number = p.p) GROUP BY c.capture_id) cut
  USING (capture_id)
)
UNION ALL
SELECT 'issuances' AS kind, capture_id, max_page, stop_page,
  CAST(CASE WHEN stop_page IS NOT NULL THEN stop_page - 1 ELSE least(max_page, 100) END AS INTEGER) AS last_kept_page,
  kept_rows,
  CASE WHEN stop_page IS NOT NULL AND NOT present THEN 'missing_page' WHEN stop_page IS NOT NULL THEN 'no_new_rows'
       WHEN max_page > 100 THEN 'page_limit' ELSE 'end' END AS stop_reason
FROM (
  SELECT c.capture_id, c.max_page,
    CAST(CASE WHEN cut.cut_page <= least(100, c.max_page) THEN cut.cut_page END AS INTEGER) AS stop_page,
    EXISTS (SELECT 1 FROM r_issuances x WHERE x.capture_id = c.capture_id AND x.page_number = cut.cut_page) AS present,
    (SELECT count(*) FROM f_issuances f WHERE f.capture_id = c.capture_id AND f.page_number >= 1 AND f.page_number < cut.cut_page) AS kept_rows
  FROM (SELECT capture_id, max(page_number) AS max_page FROM r_issuances GROUP BY capture_id) c
  JOIN (SELECT c.capture_id, min(p.p) AS cut_page FROM (SELECT DISTINCT capture_id FROM r_issuances) c CROSS JOIN range(1, 102) p(p)
        WHERE NOT EXISTS (SELECT 1 FROM f_issuances g WHERE g.capture_id = c.capture_id AND g.page_number = p.p) GROUP BY c.capture_id) cut
  USING (capture_id)
)
