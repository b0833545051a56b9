SELECT version, v.id AS champion_id, v.key AS champion_key, v.name AS name,
       v.image."full" AS image_file
FROM (SELECT version, unnest(map_values(data)) AS v FROM champion_catalog)
