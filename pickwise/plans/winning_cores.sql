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
members AS (
    SELECT DISTINCT game_id, 1 AS win, unnest(winner_ids) AS id FROM accepted
    UNION ALL
    SELECT DISTINCT game_id, 0 AS win, unnest(loser_ids) AS id FROM accepted
),
twos AS (
    SELECT a.game_id, a.win, a.id * 1000 + b.id AS core_key, [a.id, b.id] AS ids, b.id AS last
    FROM members a JOIN members b ON a.game_id = b.game_id AND a.win = b.win AND a.id < b.id
),
threes AS (
    SELECT g.game_id, g.win, core_key * 1000 + m.id AS core_key, list_append(ids, m.id) AS ids, m.id AS last
    FROM twos g JOIN members m ON g.game_id = m.game_id AND g.win = m.win AND m.id > g.last
),
fours AS (
    SELECT g.game_id, g.win, core_key * 1000 + m.id AS core_key, list_append(ids, m.id) AS ids, m.id AS last
    FROM threes g JOIN members m ON g.game_id = m.game_id AND g.win = m.win AND m.id > g.last
),
fives AS (
    SELECT g.game_id, g.win, core_key * 1000 + m.id AS core_key, list_append(ids, m.id) AS ids, m.id AS last
    FROM fours g JOIN members m ON g.game_id = m.game_id AND g.win = m.win AND m.id > g.last
)
SELECT core_key, any_value(ids) AS champion_ids, count(*)::BIGINT AS games, sum(win)::BIGINT AS wins,
       100.0 * sum(win) / count(*) AS win_pct
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours UNION ALL FROM fives)
GROUP BY core_key HAVING count(*) >= 30
