SELECT * FROM last_rows
UNION ALL
SELECT * FROM stored_posts ANTI JOIN last_rows USING (year, month, date, hour, id)
