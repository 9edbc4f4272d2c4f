-- needs: _profiles
SELECT (SELECT count(*) FROM _profiles) AS profile_rows,
  (SELECT count(DISTINCT source_name) FROM _profiles WHERE source_name <> '') AS sources,
  (SELECT CAST(coalesce(sum(related_projects_count), 0) AS BIGINT) FROM _profiles) AS linked_projects,
  (SELECT count(*) FROM _profiles WHERE related_projects_count > 0) AS profiles_with_projects,
  (SELECT methodology_name FROM _profiles WHERE related_projects_count IS NOT NULL
   ORDER BY related_projects_count DESC, methodology_name NULLS FIRST LIMIT 1) AS top_profile
