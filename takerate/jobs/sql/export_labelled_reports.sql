WITH fixed (report, labels) AS (
    VALUES
        ('qr', ['#Фототовара', 'СредРеалюмиссия', 'СредняяРеальнаяКомиссия', 'Средспп', 'Средквб']),
        ('barcode', [
            '#ФотоТовара', '#Кабинет', '#ДатаСоздания', '#ДатаИзменения', '#Баркод', '#АртикулSCU',
            '#Категория', '#АртикулПродавца', '#СсылкаНаФото', '#Фото', '#(Р)CредРеалКомиссия(РК)',
            '#(%)СредняяРеальнаяКомиссия', '#(%)СредСПП', '#(%)СредКВВ'
        ])
),
headers AS (
    SELECT report, list_concat(
        ['#QR', '#ДатаЗаведенияТовара', '#Сборный/Элементарный', '#ТипТовара', '#Товар', '#СсылкаНаФотоТовара'],
        labels,
        (
            SELECT flatten(list([rr_dt || '_RK', rr_dt || '_SPP', rr_dt || '_TOTAL'] ORDER BY rr_dt))
            FROM period_days
        )
    ) AS labels
    FROM fixed
)
SELECT report, generate_subscripts(labels, 1)::INTEGER AS col_no, unnest(labels) AS label FROM headers
