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
candidates AS (SELECT DISTINCT * FROM counter_stats WHERE games >= 30),
top AS (
    SELECT * FROM (
        SELECT adversary_id, champion_id, win_pct, wins, games,
               row_number() OVER (PARTITION BY adversary_id
                                  ORDER BY win_pct DESC, games DESC, champion_id, wins DESC) AS rank
        FROM candidates
    ) WHERE rank <= 5
),
parsed AS (
    SELECT request_file,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                 AND regexp_full_match(
                     regexp_replace(body, '"[^"\\]*(\\.[^"\\]*)*"', '', 'g'), '\s*\[[\s,]*\]\s*')
                THEN from_json(body, '["VARCHAR"]') END AS raw_ids
    FROM pick_requests
),
trimmed AS (
    SELECT request_file, raw_ids,
           list_transform(raw_ids, lambda x: CASE
               WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[0-9]+')
                AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS BIGINT) BETWEEN 1 AND 999
               THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS nums
    FROM parsed
),
validated AS (
    SELECT request_file, CASE WHEN reason IS NULL THEN nums END AS champion_ids,
           reason AS reject_reason
    FROM (
        SELECT *, CASE
            WHEN raw_ids IS NULL OR len(raw_ids) = 0 THEN 'empty'
            WHEN len(raw_ids) > 5 THEN 'too_many'
            WHEN list_count(nums) < len(nums) THEN 'bad_id'
            WHEN len(list_distinct(nums)) < len(nums) THEN 'duplicate'
        END AS reason FROM trimmed
    )
),
adversaries AS (
    SELECT request_file, generate_subscripts(ids, 1) AS slot, unnest(ids) AS adversary_id
    FROM (SELECT request_file, list_sort(champion_ids) AS ids FROM validated
          WHERE reject_reason IS NULL)
),
answers AS (
    SELECT a.request_file, NULL::VARCHAR AS reject_reason, a.slot::INTEGER AS slot, a.adversary_id,
           coalesce(t.rank, 1)::INTEGER AS rank, coalesce(t.champion_id, 0)::BIGINT AS champion_id,
           coalesce(t.win_pct, 0.0)::DOUBLE AS win_pct, coalesce(t.wins, 0)::BIGINT AS wins,
           coalesce(t.games, 0)::BIGINT AS games
    FROM adversaries a LEFT JOIN top t USING (adversary_id)
    UNION ALL
    SELECT request_file, reject_reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM validated WHERE reject_reason IS NOT NULL
)
SELECT * FROM answers
