WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id ORDER BY fetched_at DESC, source_file DESC) AS copy_rank
        FROM match_docs WHERE game_id IS NOT NULL
    ) WHERE copy_rank = 1
),
lists AS (
    SELECT TRY_CAST(regexp_extract(source_file, '^accountIds/([0-9]+)\.json$', 1) AS BIGINT) AS account_id,
           max(fetched_at) AS list_fetched_at
    FROM match_list_entries GROUP BY 1 HAVING account_id IS NOT NULL
),
played AS (
    SELECT DISTINCT game_id, game_creation, p.accountId AS account_id
    FROM (SELECT game_id, game_creation, unnest(participants) AS p FROM kept)
)
SELECT account_id, list_fetched_at, count(*)::BIGINT AS newer_games, max(game_creation) AS last_game
FROM played JOIN lists USING (account_id)
WHERE game_creation > list_fetched_at
GROUP BY account_id, list_fetched_at
