SELECT * FROM stored_posts WHERE [year, month, date] < [2016, 11, 7]
