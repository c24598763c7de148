WITH m AS (
    SELECT lower(rtrim(year)) AS a, lower(rtrim(round)) AS b, lower(rtrim(game_number)) AS c,
           lower(rtrim(league)) AS d, lower(rtrim(sport_type)) AS e, lower(rtrim(bet_option)) AS f,
           min(game_date) AS gd
    FROM markets WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT p.pick_id, coalesce(p.game_date, m.gd) AS game_date, p.update_dt
FROM picks p LEFT JOIN m
  ON p.game_date IS NULL AND lower(rtrim(p.year)) = m.a AND lower(rtrim(p.round)) = m.b
 AND lower(rtrim(p.game_number)) = m.c AND lower(rtrim(p.league)) = m.d
 AND lower(rtrim(p.sport_type)) = m.e AND lower(rtrim(p.bet_option)) = m.f
