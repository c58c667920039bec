SELECT * FROM sizes_after_each_load
