-- needs: _documents
SELECT * FROM _documents
