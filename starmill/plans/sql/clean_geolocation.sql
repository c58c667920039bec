SELECT * EXCLUDE (point_count) FROM zip_prefixes
