SELECT barcode, row_id, nm_id, sa_name, subject_name FROM first_lines
