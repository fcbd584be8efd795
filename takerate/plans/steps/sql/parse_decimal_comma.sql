SELECT row_id, retail, pay, spp FROM lines
