WITH RECURSIVE names AS (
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
game_accounts AS (
    SELECT DISTINCT game_id, p.accountId AS account_id
    FROM (SELECT game_id, unnest(participants) AS p FROM match_docs WHERE game_id IS NOT NULL)
    WHERE p.accountId IS NOT NULL
),
walk(account_id, depth) AS (
    SELECT account_id, 0 FROM league_accounts
    UNION
    SELECT ga.account_id, w.depth + 1
    FROM walk w
    JOIN lists l ON l.account_id = w.account_id
    JOIN game_accounts ga ON ga.game_id = l.game_id
    WHERE w.depth < 40
),
depths AS (SELECT account_id, min(depth) AS depth FROM walk GROUP BY account_id)
SELECT l.game_id, (min(d.depth) + 1)::INTEGER AS hop
FROM lists l JOIN depths d ON l.account_id = d.account_id
GROUP BY l.game_id
