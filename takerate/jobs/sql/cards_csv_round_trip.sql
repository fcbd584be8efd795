SELECT * EXCLUDE (photo_link) FROM card_rows
