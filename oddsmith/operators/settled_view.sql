-- Every pick with the result it would settle on (NULL when none).
SELECT p.*, r.res
FROM picks p LEFT JOIN {{settling_results}} r
  ON lower(rtrim(p.year)) = r.k_year AND lower(rtrim(p.game_number)) = r.k_game
 AND lower(rtrim(p.league)) = r.k_league AND lower(rtrim(p.sport_type)) = r.k_sport
 AND lower(rtrim(p.bet_option)) = r.k_option AND lower(replace(p.round, ' ', '')) = r.k_round
 AND lower(replace(p.home_team, ' ', '')) = r.k_home AND lower(replace(p.away_team, ' ', '')) = r.k_away
