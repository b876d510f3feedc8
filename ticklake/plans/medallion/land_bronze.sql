SELECT partition_id, line FROM topic_lines WHERE line IS NOT NULL
