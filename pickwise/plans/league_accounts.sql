WITH names AS (
    SELECT DISTINCT e.playerOrTeamName AS player_name
    FROM (SELECT unnest(entries) AS e FROM league_docs)
    WHERE e.playerOrTeamName IS NOT NULL
),
player_keys AS (
    SELECT substr(source_file, 9, length(source_file) - 13) AS player_key, account_id
    FROM player_docs
    WHERE source_file LIKE 'players/%.json'
),
league_accounts AS (
    SELECT n.player_name, k.player_key, k.account_id
    FROM names n JOIN player_keys k ON replace(n.player_name, ' ', '%20') = k.player_key
)
SELECT player_name, player_key, account_id FROM league_accounts
