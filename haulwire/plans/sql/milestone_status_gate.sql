SELECT sequence_no, fk_order_no, status_code, description, stop_sequence, verdict FROM {{milestone_records}}
