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
pool AS (
    SELECT regexp_extract(source_file, '^accountIds/([0-9]+)\.json$', 1)::BIGINT AS account_id,
           champion AS champion_id, count(DISTINCT game_id)::BIGINT AS own_games
    FROM match_list_entries
    WHERE regexp_full_match(source_file, 'accountIds/[0-9]+\.json')
    GROUP BY 1, 2 HAVING count(DISTINCT game_id) >= 5
),
split_lines AS (
    SELECT string_split(regexp_replace(line, '\s+$', ''), ',') AS f FROM stat_lines
),
outside AS (
    SELECT f[1]::BIGINT AS adversary_id, f[2]::BIGINT AS champion_id, f[3]::DOUBLE AS win_pct,
           f[4]::BIGINT AS wins, f[5]::BIGINT AS games
    FROM split_lines
    WHERE len(f) = 5
      AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
      AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
),
candidates AS (SELECT DISTINCT * FROM outside WHERE games >= 30)
SELECT account_id, adversary_id,
       (row_number() OVER (PARTITION BY account_id, adversary_id
                           ORDER BY win_pct DESC, games DESC, champion_id, wins DESC))::INTEGER AS rank,
       champion_id, own_games, win_pct, wins, games
FROM pool JOIN candidates USING (champion_id)
WHERE account_id IN (SELECT account_id FROM league_accounts)
QUALIFY rank <= 5
