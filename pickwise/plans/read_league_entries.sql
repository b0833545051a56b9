SELECT league_id, fetched_at, tier, e.playerOrTeamId AS player_id,
       e.playerOrTeamName AS player_name
FROM (SELECT league_id, fetched_at, tier, unnest(entries) AS e FROM league_docs)
