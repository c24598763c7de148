SELECT game_number, game_date, bet_option, home_team, away_team, odds_win, odds_draw, odds_lose,
       win_league_rate, draw_league_rate, lose_league_rate, win_all_rate, draw_all_rate, lose_all_rate,
       win_pct, draw_pct, lose_pct
FROM {{adjusted_probabilities}}
