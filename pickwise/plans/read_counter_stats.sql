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
)
SELECT * FROM outside
