-- Every purchase with quota left when misses and cancellations are refunded,
-- paired with every signal its product's minimum odds allow.
SELECT q.pay_id, q.user_id, q.prod_id, q.next_seq, s.round, s.game_number, s.league, s.sport_type,
       s.bet_option, s.home_team, s.away_team, s.odds_win, s.odds_draw, s.odds_lose,
       s.selection, s.selected_odds
FROM {{remaining_quota_v2}} q
JOIN {{pick_signals}} s ON q.pick_mp < 3.5 AND q.pick_mp <= s.selected_odds
