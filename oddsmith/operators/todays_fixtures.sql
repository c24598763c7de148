SELECT home_team_code, away_team_code FROM games
WHERE try_strptime(game_date, '%Y-%m-%d')::DATE = DATE '2026-04-26'
