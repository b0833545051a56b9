WITH stored AS (
    SELECT 'league' AS kind, queue AS resource_key FROM league_docs
    UNION SELECT 'player', regexp_extract(source_file, '^players/(.*)\.json$', 1) FROM player_docs
    UNION SELECT 'match_list', regexp_extract(source_file, '^accountIds/(.*)\.json$', 1) FROM match_list_entries
    UNION SELECT 'match', regexp_extract(source_file, '^games/[^/]+/([^/]+)\.json$', 1) FROM match_docs
),
lost AS (
    SELECT kind, resource_key, 'lost' AS problem, max(attempted_at) AS last_attempt
    FROM fetch_log
    WHERE status = 'ok' AND kind IN ('league', 'player', 'match_list', 'match')
      AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.kind = fetch_log.kind AND s.resource_key = fetch_log.resource_key)
    GROUP BY 1, 2
),
unlogged AS (
    SELECT kind, resource_key, 'unlogged' AS problem, NULL::TIMESTAMP AS last_attempt
    FROM stored s
    WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.kind = s.kind AND f.resource_key = s.resource_key)
)
SELECT * FROM lost UNION ALL SELECT * FROM unlogged
