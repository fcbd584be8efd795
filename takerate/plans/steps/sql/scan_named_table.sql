SELECT * FROM text_lines
