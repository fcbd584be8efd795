SELECT qr AS "#QR", create_date AS "#ДатаЗаведенияТовара", se AS "#Сборный/Элементарный",
    product_type AS "#ТипТовара", product AS "#Товар", link_photo AS "#СсылкаНаФотоТовара"
FROM product_rows
