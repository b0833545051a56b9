SELECT substr(source_file, 9, length(source_file) - 13) AS player_key, account_id, summoner_id
FROM player_docs WHERE source_file LIKE 'players/%.json'
