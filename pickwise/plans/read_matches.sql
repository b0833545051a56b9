WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
)
SELECT game_id, source_file, fetched_at, game_creation, queue_id,
       list_transform(teams, lambda t: {'teamId': t.teamId, 'win': t.win}) AS teams,
       list_transform(participants,
                      lambda p: {'teamId': p.teamId, 'championId': p.championId}) AS participants
FROM kept
