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
),
lists AS (
    SELECT DISTINCT
        CAST(regexp_extract(source_file, '^accountIds/([0-9]+)\.json$', 1) AS BIGINT) AS account_id,
        game_id
    FROM match_list_entries
    WHERE regexp_full_match(source_file, 'accountIds/[0-9]+\.json')
),
league_games AS (
    SELECT DISTINCT game_id FROM lists
    WHERE account_id IN (SELECT account_id FROM league_accounts)
),
featured AS (
    SELECT g.gameId AS game_id, count(DISTINCT source_file) AS snapshots
    FROM (SELECT source_file, unnest(game_list) AS g FROM featured_game_docs)
    WHERE g.gameId IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.game_id, f.game_id) AS game_id, l.game_id IS NOT NULL AS in_league,
       coalesce(f.snapshots, 0)::BIGINT AS featured_snapshots
FROM league_games l FULL OUTER JOIN featured f ON l.game_id = f.game_id
