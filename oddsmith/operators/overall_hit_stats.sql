WITH s AS {{market_sides}}, b AS {{odds_buckets}},
o AS (SELECT sport_type, bet_option, side, odds, sum(games) AS g, sum(hits) AS h FROM b GROUP BY ALL)
SELECT s.round, s.game_number, s.league, s.sport_type, s.bet_option, s.home_team, s.away_team,
       s.side, s.odds, (o.g * s.n)::BIGINT AS games, (o.h * s.n)::BIGINT AS hits,
       (((200 * o.h + o.g) // (2 * o.g))::DECIMAL(18,0) * 0.01)::DECIMAL(3,2) AS rate
FROM s LEFT JOIN o
  ON s.sport_type = o.sport_type AND s.bet_option = o.bet_option AND s.side = o.side AND s.lookup = o.odds
