-- needs: _export
SELECT * FROM _export
