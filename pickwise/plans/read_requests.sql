WITH parsed AS (
    SELECT request_file,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                 AND regexp_full_match(
                     regexp_replace(body, '"[^"\\]*(\\.[^"\\]*)*"', '', 'g'), '\s*\[[\s,]*\]\s*')
                THEN from_json(body, '["VARCHAR"]') END AS raw_ids
    FROM pick_requests
),
trimmed AS (
    SELECT request_file, raw_ids,
           list_transform(raw_ids, lambda x: CASE
               WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[0-9]+')
                AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS BIGINT) BETWEEN 1 AND 999
               THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS nums
    FROM parsed
),
validated AS (
    SELECT request_file, CASE WHEN reason IS NULL THEN nums END AS champion_ids,
           reason AS reject_reason
    FROM (
        SELECT *, CASE
            WHEN raw_ids IS NULL OR len(raw_ids) = 0 THEN 'empty'
            WHEN len(raw_ids) > 5 THEN 'too_many'
            WHEN list_count(nums) < len(nums) THEN 'bad_id'
            WHEN len(list_distinct(nums)) < len(nums) THEN 'duplicate'
        END AS reason FROM trimmed
    )
)
SELECT request_file, raw_ids FROM parsed
