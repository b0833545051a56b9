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
latest AS (
    SELECT data FROM champion_catalog
    ORDER BY list_transform(string_split(version, '.'), lambda s: s::INTEGER) DESC LIMIT 1
),
roster AS (
    SELECT v.id AS champion_id, v.name AS name, v.image."full" AS image_file
    FROM (SELECT unnest(map_values(data)) AS v FROM latest)
),
played AS (
    SELECT DISTINCT game_id, unnest(winner_ids) AS champion_id, 1 AS won FROM accepted
    UNION
    SELECT DISTINCT game_id, unnest(loser_ids), 0 FROM accepted
),
per_game AS (SELECT game_id, champion_id, max(won) AS won FROM played GROUP BY 1, 2),
SELECT p.champion_id, r.name, count(*)::BIGINT AS games, sum(won)::BIGINT AS wins,
       100.0 * sum(won) / count(*) AS win_pct,
       count(*) / (SELECT count(*) FROM accepted) AS pick_share
FROM per_game p LEFT JOIN roster r ON p.champion_id = r.champion_id
GROUP BY p.champion_id, r.name
