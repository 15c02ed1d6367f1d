SELECT * FROM recovered_rows
