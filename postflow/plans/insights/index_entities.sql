SELECT DISTINCT kind, term, id FROM stored_terms
