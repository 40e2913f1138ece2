SELECT input_seq, field_name, object_key, file_nbr, step::INT AS step, old_value, new_value FROM {{feed_changes}}
