SELECT * FROM games
WHERE try_strptime(game_date, '%Y-%m-%d')::DATE BETWEEN DATE '2025-03-22' AND DATE '2035-10-31'
