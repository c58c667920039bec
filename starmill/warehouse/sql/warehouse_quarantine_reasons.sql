SELECT table_name, reason, count(*) AS row_count FROM rejections_in_full_load WHERE reason IS NOT NULL GROUP BY ALL
