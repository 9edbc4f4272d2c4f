-- needs: _projects
WITH v AS (SELECT source_id, lower(trim(regexp_replace(methodology_name, '[{WS}]+', ' ', 'g'))) AS normalized_label, methodology_name AS variant, count(*) AS rows
  FROM _projects WHERE trim(regexp_replace(methodology_name, '[{WS}]+', ' ', 'g')) <> '' GROUP BY ALL)
SELECT * FROM v WHERE (SELECT count(*) FROM v w WHERE w.source_id = v.source_id AND w.normalized_label = v.normalized_label) > 1
