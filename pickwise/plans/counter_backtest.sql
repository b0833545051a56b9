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
won AS (SELECT DISTINCT game_id, game_creation, unnest(winner_ids) AS champion_id FROM accepted),
lost AS (SELECT DISTINCT game_id, unnest(loser_ids) AS champion_id FROM accepted),
pairs AS (
    SELECT date_trunc('month', game_creation)::DATE AS month, l.champion_id AS adversary_id, w.champion_id, 1 AS win
    FROM won w JOIN lost l USING (game_id)
    UNION ALL
    SELECT date_trunc('month', game_creation)::DATE, w.champion_id, l.champion_id, 0
    FROM won w JOIN lost l USING (game_id)
),
monthly AS (
    SELECT month, adversary_id, champion_id, sum(win)::BIGINT AS wins, count(*)::BIGINT AS games
    FROM pairs GROUP BY ALL
),
past AS (
    SELECT m.month, adversary_id, champion_id, sum(games)::BIGINT AS past_games,
           100.0 * sum(wins) / sum(games) AS past_win_pct
    FROM (SELECT DISTINCT month FROM monthly) m JOIN monthly p ON p.month < m.month
    GROUP BY m.month, adversary_id, champion_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, adversary_id
                                 ORDER BY past_win_pct DESC, past_games DESC, champion_id)::INTEGER AS rank
    FROM past WHERE past_games >= 30
)
SELECT r.month, adversary_id, rank, champion_id, past_games, past_win_pct,
       coalesce(games, 0)::BIGINT AS later_games, coalesce(wins, 0)::BIGINT AS later_wins,
       100.0 * wins / games AS later_win_pct
FROM ranked r LEFT JOIN monthly USING (month, adversary_id, champion_id)
WHERE rank <= 5
