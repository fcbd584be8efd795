SELECT row_id, supplier_oper_name, retail, pay, contribution FROM lines
