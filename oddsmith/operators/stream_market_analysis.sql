-- Each open market row analysed on its own (repeats stay repeated).
WITH a AS {{market_analysis}},
m AS (SELECT * FROM markets WHERE deadline_date > TIMESTAMP '2026-04-26 12:00:00')
SELECT m.round, m.game_number, m.league, m.sport_type, m.bet_option, m.home_team, m.away_team,
       m.odds_win, m.odds_draw, m.odds_lose, a.win_league_rate, a.lose_league_rate,
       a.win_all_rate, a.lose_all_rate, a.win_league_ev, a.lose_league_ev
FROM m JOIN a
  ON m.game_number IS NOT DISTINCT FROM a.game_number AND m.sport_type IS NOT DISTINCT FROM a.sport_type
 AND m.league IS NOT DISTINCT FROM a.league AND m.bet_option IS NOT DISTINCT FROM a.bet_option
 AND m.home_team IS NOT DISTINCT FROM a.home_team AND m.away_team IS NOT DISTINCT FROM a.away_team
 AND m.odds_win IS NOT DISTINCT FROM a.odds_win AND m.odds_draw IS NOT DISTINCT FROM a.odds_draw
 AND m.odds_lose IS NOT DISTINCT FROM a.odds_lose AND m.round IS NOT DISTINCT FROM a.round
