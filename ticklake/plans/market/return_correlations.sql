SELECT * FROM symbol_pairs WHERE shared_hours >= 8
