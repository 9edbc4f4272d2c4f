WITH RECURSIVE lines AS (SELECT row_number() OVER () AS line, nullif(regexp_replace(gsid, '^[{WS}]+|[{WS}]+$', '', 'g'), '') AS id,
    nullif(regexp_replace(poa_gsid, '^[{WS}]+|[{WS}]+$', '', 'g'), '') AS programme, country,
    replace(estimated_annual_credits, ',', '') AS credits FROM (SELECT DISTINCT * FROM export_projects)),
belongs AS (SELECT line, id, programme AS programme_id FROM lines WHERE programme IS NOT NULL
  UNION SELECT l.line, l.id, b.programme_id FROM lines l JOIN belongs b ON l.programme = b.id)
SELECT programme_id, programme_id IN (SELECT id FROM lines WHERE id IS NOT NULL) AS listed,
  count(*) FILTER (l.programme = programme_id) AS direct_members, count(*) AS members,
  count(DISTINCT country) FILTER (regexp_replace(country, '[{WS}]+', '', 'g') <> '') AS countries,
  CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(credits), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(credits) AS DECIMAL(38,6)) END), 0) AS DECIMAL(38,6))
    AS estimated_annual_credits
FROM belongs JOIN lines l USING (line) GROUP BY programme_id
