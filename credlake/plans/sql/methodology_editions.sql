-- needs: _projects
WITH l AS (SELECT source_id, trim(source_project_id) AS id, lower(trim(regexp_replace(methodology_name, '[{WS}]+', ' ', 'g'))) AS label
  FROM _projects WHERE trim(regexp_replace(methodology_name, '[{WS}]+', ' ', 'g')) <> ''),
e AS (SELECT *, regexp_extract(label, '(?:[ ,](?:v|version) *([0-9]+(?:\.[0-9]+)*)\.?|, *[0-9]{4})$', 1)
    || regexp_extract(label, ', *([0-9]{4})$', 1) AS named,
  regexp_replace(label, '[ ,]*(?:[ ,](?:v|version) *[0-9]+(?:\.[0-9]+)*\.?|, *[0-9]{4})$', '') AS stem FROM l),
u AS (SELECT source_id, CASE WHEN named <> '' AND stem <> '' THEN stem ELSE label END AS family,
    CASE WHEN named <> '' AND stem <> '' THEN named END AS edition, count(DISTINCT coalesce(id, '')) AS projects FROM e GROUP BY ALL),
n AS (SELECT *, [CAST(part AS HUGEINT) FOR part IN string_split(regexp_replace(edition, '(\.0+)+$', ''), '.')] AS numbers FROM u)
SELECT source_id, family, edition, projects, CASE WHEN edition IS NOT NULL THEN
  EXISTS (SELECT 1 FROM n h WHERE h.source_id = n.source_id AND h.family = n.family AND h.edition IS NOT NULL AND h.numbers > n.numbers) END AS superseded
FROM n
