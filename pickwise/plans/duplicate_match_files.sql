SELECT game_id, count(DISTINCT source_file)::BIGINT AS files,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM match_docs WHERE game_id IS NOT NULL
GROUP BY game_id HAVING count(DISTINCT source_file) >= 2
