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
    SELECT game_id, source_file, reject_reason,
        CASE WHEN reject_reason IS NULL THEN list_sort(list_transform(
            list_filter(participants, lambda p: p.teamId = winner_team), lambda p: p.championId)) END
            AS winner_ids,
        CASE WHEN reject_reason IS NULL THEN list_sort(list_transform(
            list_filter(participants, lambda p: p.teamId = loser_team), lambda p: p.championId)) END
            AS loser_ids
    FROM verdict
),
tier_counts AS (
    SELECT source_file, p.highestAchievedSeasonTier AS tier, count(*) AS n
    FROM (SELECT source_file, unnest(participants) AS p
          FROM (SELECT DISTINCT source_file, participants FROM match_tier_docs))
    WHERE p.highestAchievedSeasonTier IN ('CHALLENGER', 'MASTER', 'DIAMOND', 'PLATINUM', 'GOLD', 'SILVER', 'BRONZE')
    GROUP BY 1, 2
),
file_tiers AS (
    SELECT source_file, tier FROM tier_counts
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY n DESC,
        list_position(['CHALLENGER', 'MASTER', 'DIAMOND', 'PLATINUM', 'GOLD', 'SILVER', 'BRONZE'], tier)) = 1
),
accepted AS (
    SELECT game_id, coalesce(tier, 'UNRANKED') AS tier, winner_ids, loser_ids
    FROM sorted LEFT JOIN file_tiers USING (source_file) WHERE reject_reason IS NULL
),
won AS (SELECT DISTINCT game_id, tier, unnest(winner_ids) AS champion_id FROM accepted),
lost AS (SELECT DISTINCT game_id, tier, unnest(loser_ids) AS champion_id FROM accepted),
pairs AS (
    SELECT w.tier, l.champion_id AS adversary_id, w.champion_id, 1 AS win FROM won w JOIN lost l USING (game_id)
    UNION ALL
    SELECT w.tier, w.champion_id AS adversary_id, l.champion_id, 0 AS win FROM won w JOIN lost l USING (game_id)
)
SELECT tier, adversary_id, champion_id, 100.0 * sum(win) / count(*) AS win_pct,
       sum(win)::BIGINT AS wins, count(*)::BIGINT AS games
FROM pairs GROUP BY 1, 2, 3
