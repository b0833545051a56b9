WITH attempts AS (SELECT DISTINCT * FROM fetch_log),
grouped AS (
    SELECT kind, resource_key, count(*)::BIGINT AS attempts, max(attempted_at) AS last_attempt,
           bool_or(status = 'ok') AS any_ok
    FROM attempts GROUP BY 1, 2
)
SELECT g.kind, g.resource_key, g.attempts, g.last_attempt,
       (SELECT max(http_status) FROM attempts a WHERE a.kind = g.kind
           AND a.resource_key = g.resource_key AND a.attempted_at = g.last_attempt) AS last_http_status
FROM grouped g WHERE NOT g.any_ok
