-- needs: _evidence
SELECT * FROM _evidence
