SELECT * EXCLUDE (_id) FROM (SELECT unnest(wide), _id FROM docs WHERE is_post AND NOT is_reply)
ANTI JOIN stored_posts USING (year, month, date, hour, id)
QUALIFY row_number() OVER (PARTITION BY year, month, date, hour, id ORDER BY _id) = 1
