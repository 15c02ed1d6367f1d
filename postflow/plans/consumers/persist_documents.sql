SELECT * FROM stored_docs
UNION ALL
SELECT * FROM first_documents ANTI JOIN stored_docs USING (_id)
