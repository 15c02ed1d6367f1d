SELECT 'posts' AS topic, NULL::VARCHAR AS msg_key, line AS msg_value FROM feed_lines WHERE line <> ''
