SELECT * FROM recovered_rows
UNION ALL
SELECT * FROM stored_posts ANTI JOIN recovered_rows USING (year, month, date, hour, id)
