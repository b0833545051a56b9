WITH lists AS (
    SELECT DISTINCT
        CAST(regexp_extract(source_file, '^accountIds/([0-9]+)\.json$', 1) AS BIGINT) AS account_id,
        game_id
    FROM match_list_entries
    WHERE regexp_full_match(source_file, 'accountIds/[0-9]+\.json')
)
SELECT account_id, game_id FROM lists
