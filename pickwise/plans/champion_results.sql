WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
),
picks AS (SELECT game_id, unnest(participants) AS p FROM kept),
sides_of AS (SELECT game_id, unnest(teams) AS t FROM kept),
outcomes AS (
    SELECT picks.game_id, p.teamId AS team_id, p.championId AS champion_id, t.win AS win
    FROM picks JOIN sides_of ON picks.game_id = sides_of.game_id AND p.teamId = t.teamId
),
latest AS (
    SELECT data FROM champion_catalog
    ORDER BY list_transform(string_split(version, '.'), lambda s: s::INTEGER) DESC LIMIT 1
),
roster AS (
    SELECT v.id AS champion_id, v.name AS name, v.image."full" AS image_file
    FROM (SELECT unnest(map_values(data)) AS v FROM latest)
)
SELECT r.name, o.win FROM outcomes o JOIN roster r ON o.champion_id = r.champion_id
