SELECT silent_from, silent_to,
    strftime(make_timestamp(epoch_us(silent_from)), '%Y%m%d%H%M') AS from_date,
    strftime(make_timestamp(epoch_us(silent_to) + 59999999), '%Y%m%d%H%M') AS to_date
FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_to FROM feed_lines)
WHERE epoch_us(silent_to) - epoch_us(silent_from) > 300000000
