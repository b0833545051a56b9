WITH split_lines AS (
    SELECT string_split(regexp_replace(line, '\s+$', ''), ',') AS f FROM stat_lines
),
outside AS (
    SELECT f[1]::BIGINT AS adversary_id, f[2]::BIGINT AS champion_id, f[3]::DOUBLE AS win_pct,
           f[4]::BIGINT AS wins, f[5]::BIGINT AS games
    FROM split_lines
    WHERE len(f) = 5
      AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
      AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[4], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
),
candidates AS (SELECT DISTINCT * FROM outside WHERE games >= 30),
top AS (
    SELECT * FROM (
        SELECT adversary_id, champion_id, win_pct, wins, games,
               row_number() OVER (PARTITION BY adversary_id
                                  ORDER BY win_pct DESC, games DESC, champion_id, wins DESC) AS rank
        FROM candidates
    ) WHERE rank <= 5
),
parsed AS (
    SELECT request_file,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                 AND regexp_full_match(
                     regexp_replace(body, '"[^"\\]*(\\.[^"\\]*)*"', '', 'g'), '\s*\[[\s,]*\]\s*')
                THEN from_json(body, '["VARCHAR"]') END AS raw_ids
    FROM pick_requests
),
trimmed AS (
    SELECT request_file, raw_ids,
           list_transform(raw_ids, lambda x: CASE
               WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[0-9]+')
                AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS BIGINT) BETWEEN 1 AND 999
               THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS nums
    FROM parsed
),
validated AS (
    SELECT request_file, CASE WHEN reason IS NULL THEN nums END AS champion_ids,
           reason AS reject_reason
    FROM (
        SELECT *, CASE
            WHEN raw_ids IS NULL OR len(raw_ids) = 0 THEN 'empty'
            WHEN len(raw_ids) > 5 THEN 'too_many'
            WHEN list_count(nums) < len(nums) THEN 'bad_id'
            WHEN len(list_distinct(nums)) < len(nums) THEN 'duplicate'
        END AS reason FROM trimmed
    )
),
adversaries AS (
    SELECT request_file, generate_subscripts(ids, 1) AS slot, unnest(ids) AS adversary_id
    FROM (SELECT request_file, list_sort(champion_ids) AS ids FROM validated
          WHERE reject_reason IS NULL)
),
answers AS (
    SELECT a.request_file, NULL::VARCHAR AS reject_reason, a.slot::INTEGER AS slot, a.adversary_id,
           coalesce(t.rank, 1)::INTEGER AS rank, coalesce(t.champion_id, 0)::BIGINT AS champion_id,
           coalesce(t.win_pct, 0.0)::DOUBLE AS win_pct, coalesce(t.wins, 0)::BIGINT AS wins,
           coalesce(t.games, 0)::BIGINT AS games
    FROM adversaries a LEFT JOIN top t USING (adversary_id)
    UNION ALL
    SELECT request_file, reject_reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM validated WHERE reject_reason IS NOT NULL
),
latest AS (
    SELECT data FROM champion_catalog
    ORDER BY list_transform(string_split(version, '.'), lambda s: s::INTEGER) DESC LIMIT 1
),
roster AS (
    SELECT v.id AS champion_id, v.name AS name, v.image."full" AS image_file
    FROM (SELECT unnest(map_values(data)) AS v FROM latest)
),
asked AS (
    SELECT adversary_id, count(*)::BIGINT AS requests,
           count(*) FILTER (WHERE champion_id = 0)::BIGINT AS placeholder_requests
    FROM answers WHERE reject_reason IS NULL AND rank = 1 GROUP BY adversary_id
),
supported AS (
    SELECT adversary_id, count(DISTINCT champion_id)::BIGINT AS supported_counters
    FROM outside WHERE games >= 30 GROUP BY adversary_id
)
SELECT a.adversary_id, r.name, a.requests, a.placeholder_requests,
       coalesce(s.supported_counters, 0)::BIGINT AS supported_counters,
       100.0 * (a.requests - a.placeholder_requests) / a.requests AS answered_pct
FROM asked a
LEFT JOIN supported s USING (adversary_id)
LEFT JOIN roster r ON r.champion_id = a.adversary_id
