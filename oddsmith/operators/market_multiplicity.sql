SELECT year, round, game_number, league, sport_type, bet_option, odds_win, odds_draw, odds_lose,
       count(*)::BIGINT AS listed
FROM markets
GROUP BY year, round, game_number, league, sport_type, bet_option, odds_win, odds_draw, odds_lose,
         home_team, away_team, game_date, deadline_date
