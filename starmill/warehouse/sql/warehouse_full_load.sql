SELECT * FROM sizes_after_full_load
