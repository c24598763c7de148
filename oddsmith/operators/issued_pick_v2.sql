-- The one pick issued under the refund rule with the default seed ('oddsmith'):
-- the candidate with the smallest digest, numbered after the largest id and
-- carrying its purchase's next sequence number.
SELECT (SELECT coalesce(max(pick_id), 0) + 1 FROM picks)::BIGINT AS pick_id,
       d.pay_id, d.user_id, d.prod_id, d.next_seq::INTEGER AS pick_seq, d.selection, d.round,
       d.game_number, d.bet_option, '경기 전' AS pick_result
FROM (
    SELECT * FROM {{open_candidates_v2}}
    ORDER BY md5('oddsmith' || '|' || coalesce(pay_id::VARCHAR, '') || '|' || coalesce(round, '') || '|'
                 || coalesce(game_number, '') || '|' || coalesce(league, '') || '|' || coalesce(sport_type, '') || '|'
                 || coalesce(bet_option, '') || '|' || coalesce(selection, '')),
             pay_id NULLS FIRST, round NULLS FIRST, game_number NULLS FIRST, league NULLS FIRST,
             sport_type NULLS FIRST, bet_option NULLS FIRST, selection NULLS FIRST,
             home_team NULLS FIRST, away_team NULLS FIRST, selected_odds NULLS FIRST
    LIMIT 1
) d
