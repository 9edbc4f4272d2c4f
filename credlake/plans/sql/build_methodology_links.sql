-- needs: _links
SELECT * FROM _links
