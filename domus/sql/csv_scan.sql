SELECT file_name, count(*) FILTER (WHERE line_no > 1 AND line <> '')::BIGINT AS row_count FROM feed_lines GROUP BY 1
