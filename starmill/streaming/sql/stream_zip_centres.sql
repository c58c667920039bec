SELECT * FROM zip_prefixes
