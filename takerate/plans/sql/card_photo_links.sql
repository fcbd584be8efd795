SELECT row_id, nmid, photo_link FROM card_rows
