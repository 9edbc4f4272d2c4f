-- needs: _projects
SELECT * FROM _projects
