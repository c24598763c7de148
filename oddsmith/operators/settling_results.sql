-- One row per settlement key with the smallest result that can settle a pick.
SELECT lower(rtrim(year)) AS k_year, lower(rtrim(game_number)) AS k_game, lower(rtrim(league)) AS k_league,
       lower(rtrim(sport_type)) AS k_sport, lower(rtrim(bet_option)) AS k_option,
       lower(replace(round, ' ', '')) AS k_round, lower(replace(home_team, ' ', '')) AS k_home,
       lower(replace(away_team, ' ', '')) AS k_away, min(game_result) AS res
FROM market_results
WHERE game_result IS NOT NULL AND game_result <> '경기전'
GROUP BY ALL
