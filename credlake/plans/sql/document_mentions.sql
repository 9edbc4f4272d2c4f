-- needs: _mentions
SELECT DISTINCT source_id, methodology_id, document_id, document_title, matched_on FROM _mentions
