-- needs: _projects
WITH keyed AS (
  SELECT lower(trim(regexp_replace(project_name, '[{WS}]+', ' ', 'g'))) AS name_key,
    lower(trim(regexp_replace(regexp_replace(country, '^\P{L}+', ''), '[{WS}]+', ' ', 'g'))) AS country_key,
    source_id, source_project_id
  FROM _projects
), shared AS (
  SELECT name_key, country_key, count(DISTINCT source_id) AS registries FROM keyed
  WHERE name_key <> '' AND country_key <> '' GROUP BY ALL HAVING count(DISTINCT source_id) > 1
)
SELECT name_key, country_key, source_id, source_project_id, any_value(registries) AS registries, count(*) AS project_rows
FROM keyed JOIN shared USING (name_key, country_key) GROUP BY name_key, country_key, source_id, source_project_id
