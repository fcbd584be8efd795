WITH states AS (FROM edits QUALIFY row_id = max(row_id) OVER (PARTITION BY nmid, updated_at)),
starts AS (
    FROM states
    QUALIFY [description, photo_link]
        IS DISTINCT FROM lag([description, photo_link]) OVER (PARTITION BY nmid ORDER BY updated_at)
)
SELECT nmid, (row_number() OVER in_time)::INTEGER AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, description, photo_link
FROM starts
WINDOW in_time AS (PARTITION BY nmid ORDER BY updated_at)
