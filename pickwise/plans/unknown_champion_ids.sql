WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
),
latest AS (
    SELECT data FROM champion_catalog
    ORDER BY list_transform(string_split(version, '.'), lambda s: s::INTEGER) DESC LIMIT 1
),
roster AS (
    SELECT v.id AS champion_id, v.name AS name, v.image."full" AS image_file
    FROM (SELECT unnest(map_values(data)) AS v FROM latest)
),
picks AS (SELECT game_id, unnest(participants).championId AS champion_id FROM kept)
SELECT champion_id, count(DISTINCT game_id)::BIGINT AS games, count(*)::BIGINT AS picks
FROM picks
WHERE champion_id IS NOT NULL AND champion_id NOT IN (SELECT champion_id FROM roster)
GROUP BY champion_id
