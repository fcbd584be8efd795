SELECT barcode, nm_id, nmid, subject_name, sa_name, created_at, updated_at, photo_link
FROM barcode_facts
