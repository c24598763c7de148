WITH h AS {{normalize_home_side}}, k AS {{alias_keys}}
SELECT h.year, h.round, h.game_number,
       CASE WHEN k.kt IS NOT NULL THEN k.league_name ELSE h.league END AS league,
       h.sport_type, h.bet_option, h.home_team,
       CASE WHEN k.kt IS NOT NULL THEN k.team_name ELSE h.away_team END AS away_team,
       h.game_date, h.game_result
FROM h LEFT JOIN k
  ON h.game_date < TIMESTAMP '2026-04-22 00:00:00'
 AND lower(rtrim(h.away_team)) = k.kt AND lower(rtrim(h.league)) = k.kl
