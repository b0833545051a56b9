WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
)
SELECT game_id, t.teamId AS team_id, t.win AS win
FROM (SELECT game_id, unnest(teams) AS t FROM kept)
