-- needs: _profiles
SELECT * FROM _profiles
