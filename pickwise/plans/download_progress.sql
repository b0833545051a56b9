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
wanted AS (
    SELECT 'league' AS kind, 'RANKED_SOLO_5x5' AS resource_key
    UNION SELECT 'player', replace(player_name, ' ', '%20') FROM names
    UNION SELECT 'match_list', CAST(account_id AS VARCHAR) FROM league_accounts
    UNION SELECT 'match', CAST(game_id AS VARCHAR) FROM league_games
),
status AS (
    SELECT w.kind, w.resource_key,
           (SELECT count(*) FROM fetch_log f WHERE f.kind = w.kind AND f.resource_key = w.resource_key) AS tries,
           (SELECT count(*) FROM fetch_log f WHERE f.kind = w.kind AND f.resource_key = w.resource_key
                                               AND f.status = 'ok') AS oks
    FROM wanted w
),
kinds AS (SELECT unnest(['league', 'player', 'match_list', 'match']) AS kind)
SELECT k.kind, count(s.kind)::BIGINT AS wanted,
       count(*) FILTER (WHERE s.oks > 0)::BIGINT AS ok,
       count(*) FILTER (WHERE s.tries > 0 AND s.oks = 0)::BIGINT AS failed,
       count(*) FILTER (WHERE s.tries = 0)::BIGINT AS pending
FROM kinds k LEFT JOIN status s ON k.kind = s.kind
GROUP BY k.kind
