-- needs: _projects
SELECT source_name, projects, CAST(round_even(projects * 100.0 / sum(projects) OVER (), 1) AS DOUBLE) AS share_pct
FROM (SELECT source_name, count(*) AS projects FROM _projects WHERE source_name <> '' GROUP BY source_name)
ORDER BY projects DESC, source_name
