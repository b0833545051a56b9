SELECT CAST(regexp_extract(source_file, '^accountIds/([0-9]+)\.json$', 1) AS BIGINT) AS account_id,
       count(DISTINCT game_id)::BIGINT AS games, min(game_time) AS first_game, max(game_time) AS last_game
FROM match_list_entries
WHERE regexp_full_match(source_file, 'accountIds/[0-9]+\.json')
GROUP BY 1
