-- Each side's figures in its own league: the bucket at the side's price, and for
-- a win or lose price of 0 the largest figures among the other sides' buckets too.
WITH s AS (SELECT *, row_number() OVER () AS line FROM {{market_sides}}),
b AS {{odds_buckets}},
matched AS (
    SELECT s.line, b.games, b.hits, b.rate
    FROM s JOIN b USING (sport_type, bet_option, league, side) WHERE s.lookup = b.odds
    UNION ALL
    SELECT s.line, b.games, b.hits, b.rate
    FROM s JOIN b USING (sport_type, bet_option, league)
    WHERE s.lookup = 0 AND s.side <> 'draw' AND b.side <> s.side
),
largest AS (SELECT line, max(games) AS games, max(hits) AS hits, max(rate) AS rate FROM matched GROUP BY line)
SELECT s.round, s.game_number, s.league, s.sport_type, s.bet_option, s.home_team, s.away_team,
       s.side, s.odds, m.games, m.hits, m.rate
FROM s LEFT JOIN largest m USING (line)
