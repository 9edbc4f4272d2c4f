-- needs: _methodologies
SELECT * FROM _methodologies
