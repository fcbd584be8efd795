SELECT row_id, retail, pay, rate FROM lines
