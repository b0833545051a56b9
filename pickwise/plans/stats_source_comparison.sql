WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
),
sides AS (
    SELECT *, teams[1] AS t1, teams[2] AS t2, coalesce(teams[1].win = 'Win', false) AS first_won
    FROM kept
),
verdict AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(len(teams) = 2 AND t1.teamId <> t2.teamId, false) THEN 'team_count'
            WHEN first_won::INT + coalesce(t2.win = 'Win', false)::INT <> 1 THEN 'winner_count'
            WHEN len(list_filter(participants, lambda p: p.teamId = t1.teamId)) <> 5
              OR len(list_filter(participants, lambda p: p.teamId = t1.teamId
                                 AND p.championId BETWEEN 1 AND 999)) <> 5
              OR len(list_filter(participants, lambda p: p.teamId = t2.teamId)) <> 5
              OR len(list_filter(participants, lambda p: p.teamId = t2.teamId
                                 AND p.championId BETWEEN 1 AND 999)) <> 5
            THEN 'bad_team'
        END AS reject_reason,
        CASE WHEN first_won THEN t1.teamId ELSE t2.teamId END AS winner_team,
        CASE WHEN first_won THEN t2.teamId ELSE t1.teamId END AS loser_team
    FROM sides
),
sorted AS (
    SELECT game_id, game_creation, queue_id, game_version, reject_reason,
        CASE WHEN reject_reason IS NULL THEN list_sort(list_transform(
            list_filter(participants, lambda p: p.teamId = winner_team), lambda p: p.championId)) END
            AS winner_ids,
        CASE WHEN reject_reason IS NULL THEN list_sort(list_transform(
            list_filter(participants, lambda p: p.teamId = loser_team), lambda p: p.championId)) END
            AS loser_ids
    FROM verdict
),
games AS (
    SELECT *, winner_ids[1] * 1000000000000 + winner_ids[2] * 1000000000 + winner_ids[3] * 1000000 + winner_ids[4] * 1000 + winner_ids[5] AS winner_key,
              loser_ids[1] * 1000000000000 + loser_ids[2] * 1000000000 + loser_ids[3] * 1000000 + loser_ids[4] * 1000 + loser_ids[5] AS loser_key
    FROM sorted
),
accepted AS (SELECT * FROM games WHERE reject_reason IS NULL),
won AS (SELECT DISTINCT game_id, game_version, unnest(winner_ids) AS champion_id FROM accepted),
lost AS (SELECT DISTINCT game_id, game_version, unnest(loser_ids) AS champion_id FROM accepted),
pairs AS (
    SELECT w.game_id, w.game_version, l.champion_id AS adversary_id, w.champion_id, 1 AS win
    FROM won w JOIN lost l USING (game_id)
    UNION ALL
    SELECT w.game_id, w.game_version, w.champion_id AS adversary_id, l.champion_id, 0 AS win
    FROM won w JOIN lost l USING (game_id)
),
counter_stats AS (
    SELECT adversary_id, champion_id,
           100.0 * sum(win) / count(*) AS win_pct,
           sum(win)::BIGINT AS wins, count(*)::BIGINT AS games
    FROM pairs GROUP BY adversary_id, champion_id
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
outside_best AS (
    SELECT adversary_id, champion_id, games, wins FROM (
        SELECT *, row_number() OVER (PARTITION BY adversary_id, champion_id
                                     ORDER BY games DESC, wins DESC) AS rn
        FROM outside
    ) WHERE rn = 1
)
SELECT coalesce(o.adversary_id, c.adversary_id) AS adversary_id,
       coalesce(o.champion_id, c.champion_id) AS champion_id,
       o.games AS outside_games, o.wins AS outside_wins,
       c.games AS computed_games, c.wins AS computed_wins,
       CASE WHEN o.adversary_id IS NOT NULL AND c.adversary_id IS NOT NULL THEN 'both'
            WHEN o.adversary_id IS NOT NULL THEN 'outside_only' ELSE 'computed_only' END AS source
FROM outside_best o FULL OUTER JOIN counter_stats c
  ON o.adversary_id = c.adversary_id AND o.champion_id = c.champion_id
