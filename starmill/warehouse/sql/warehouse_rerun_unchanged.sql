SELECT *, 0::BIGINT AS changed_rows FROM sizes_after_full_load
