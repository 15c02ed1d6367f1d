SELECT document.* FROM posts
WHERE is_document AND NOT is_reply AND post_id NOT IN (SELECT _id FROM stored_docs)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY year, month, date, hour, id) = 1
