WITH copies AS (
    SELECT row_number() OVER () AS copy_id, * FROM match_docs WHERE game_id IS NOT NULL
),
picks AS (SELECT copy_id, game_id, unnest(participants) AS p FROM copies),
sides_of AS (SELECT copy_id, unnest(teams) AS t FROM copies)
SELECT game_id, p.teamId AS team_id, p.championId AS champion_id, t.win AS win
FROM picks JOIN sides_of ON picks.copy_id = sides_of.copy_id AND p.teamId = t.teamId
