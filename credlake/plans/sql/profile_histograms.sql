-- needs: _profiles
SELECT 'countries_count' AS section, countries_count AS value, count(*) AS profiles FROM _profiles GROUP BY countries_count
UNION ALL
(SELECT 'related_projects_count', related_projects_count, count(*) AS profiles FROM _profiles
 GROUP BY related_projects_count ORDER BY profiles DESC, related_projects_count LIMIT 20)
