WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
)
SELECT game_id, p.teamId AS team_id, p.championId AS champion_id
FROM (SELECT game_id, unnest(participants) AS p FROM kept)
