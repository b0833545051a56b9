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
grouped AS (
    SELECT game_id, team_id, win,
           list_sort(list(champion_id) FILTER (WHERE champion_id IS NOT NULL)) AS champion_ids,
           count(*) AS members,
           count(*) FILTER (WHERE champion_id BETWEEN 1 AND 999) AS valid_members
    FROM outcomes GROUP BY game_id, team_id, win
)
SELECT game_id, team_id, win, coalesce(champion_ids, []::BIGINT[]) AS champion_ids,
       CASE WHEN members = 5 AND valid_members = 5 THEN champion_ids[1] * 1000000000000 + champion_ids[2] * 1000000000 + champion_ids[3] * 1000000 + champion_ids[4] * 1000 + champion_ids[5] END AS team_key
FROM grouped
