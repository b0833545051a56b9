SELECT source_file, fetched_at, g.gameId AS game_id
FROM (SELECT source_file, fetched_at, unnest(game_list) AS g FROM featured_game_docs)
