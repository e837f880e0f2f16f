SELECT epoch_ms(epoch_us(arrival_time) // 3000000 * 3000) AS batch_start, value AS line, count(*) AS line_count
FROM socket_lines
GROUP BY ALL
