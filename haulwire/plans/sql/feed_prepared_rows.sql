SELECT * EXCLUDE (has_x12) FROM {{prepared_feed}}
