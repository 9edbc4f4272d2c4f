-- needs: _projects, _issuances
SELECT DISTINCT source_name FROM (SELECT source_name FROM _projects UNION ALL SELECT source_name FROM _issuances)
WHERE source_name <> ''
