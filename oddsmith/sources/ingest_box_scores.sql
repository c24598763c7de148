SELECT game_date, try_strptime(game_date, '%Y-%m-%d')::DATE AS game_day, home_team_code, away_team_code, winner
FROM games
