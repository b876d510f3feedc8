SELECT partition_id, message_offset, last(line ORDER BY length(line), line) AS line,
    count(*) AS copies
FROM bronze_lines
GROUP BY 1, 2
