SELECT 'cards' AS origin, row_id, nmid, photo_link FROM card_rows
UNION ALL
SELECT 'card_feed', row_id, coalesce(nmid, ''), coalesce(photos[1].big, photos[1].url, '') FROM card_feed
