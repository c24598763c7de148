-- One pick per user with refund-rule candidates, seed 'oddsmith': the user's
-- candidate with the smallest digest; ids follow the largest existing id in
-- order of (digest, user).
WITH digested AS (
    SELECT *, md5('oddsmith' || '|' || coalesce(pay_id::VARCHAR, '') || '|' || coalesce(round, '') || '|'
                  || coalesce(game_number, '') || '|' || coalesce(league, '') || '|' || coalesce(sport_type, '') || '|'
                  || coalesce(bet_option, '') || '|' || coalesce(selection, '')) AS digest
    FROM {{open_candidates_v2}}
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY digest, pay_id NULLS FIRST, round NULLS FIRST, game_number NULLS FIRST,
                 league NULLS FIRST, sport_type NULLS FIRST, bet_option NULLS FIRST,
                 selection NULLS FIRST, home_team NULLS FIRST, away_team NULLS FIRST,
                 selected_odds NULLS FIRST) AS rn
    FROM digested
)
SELECT ((SELECT coalesce(max(pick_id), 0) FROM picks)
        + row_number() OVER (ORDER BY digest, user_id NULLS FIRST))::BIGINT AS pick_id,
       pay_id, user_id, prod_id, next_seq::INTEGER AS pick_seq, selection, round, game_number, bet_option,
       league, sport_type, home_team, away_team
FROM ranked
WHERE rn = 1
