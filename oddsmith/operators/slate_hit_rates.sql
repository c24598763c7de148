-- Hit rates of today's slate from baseball history. A rule says which result
-- makes a side hit for which options, and whether it adds to the pooled hits
-- (counts) or to the league's rate (rates).
WITH rules(side, results, options, counts, rates) AS (VALUES
    ('win', ['승'], ['승패','핸디캡','승1패','승5패','승무패','전반 승무패','소수핸디캡'], true, true),
    ('win', ['언더'], ['언더오버','전반 언더오버'], true, true),
    ('draw', ['무'], ['핸디캡','승무패','전반 승무패'], true, true),
    ('draw', ['무'], ['승패'], true, false),
    ('draw', ['무'], ['일반'], false, true),
    ('draw', ['1','①'], ['승1패'], true, true),
    ('draw', ['5','⑤'], ['승5패'], true, true),
    ('lose', ['패'], ['승패','핸디캡','승1패','승5패','승무패','전반 승무패','소수핸디캡'], true, true),
    ('lose', ['오버'], ['언더오버'], true, true),
    ('lose', ['오버'], ['전반 언더오버'], false, true)
),
played AS (
    SELECT bet_option, league, game_result, unnest(['win', 'draw', 'lose']) AS side,
           unnest([odds_win, odds_draw, odds_lose]) AS price
    FROM market_results WHERE sport_type = '야구'
),
prices AS (
    SELECT p.bet_option, p.league, p.side, p.price, count(*) AS games,
           count(*) FILTER (WHERE r.counts) AS hits,
           (((200 * count(*) FILTER (WHERE r.rates) + count(*)) // (2 * count(*)))::DECIMAL(18,0) * 0.01)::DECIMAL(3,2) AS rate
    FROM played p LEFT JOIN rules r
      ON r.side = p.side AND list_contains(r.results, p.game_result) AND list_contains(r.options, p.bet_option)
    GROUP BY p.bet_option, p.league, p.side, p.price
),
slate AS (SELECT *, row_number() OVER () AS market FROM (SELECT DISTINCT * FROM {{todays_slate}})),
sides AS (
    SELECT market, bet_option, league, 'win' AS side, odds_win AS price FROM slate
    UNION ALL SELECT market, bet_option, league, 'draw', odds_draw FROM slate WHERE odds_draw NOT IN (0, 1)
    UNION ALL SELECT market, bet_option, league, 'lose', odds_lose FROM slate
),
readings AS (
    SELECT s.market, s.side, s.league = p.league AS own, p.games, p.hits, p.rate
    FROM sides s JOIN prices p USING (bet_option, side, price)
    UNION ALL
    SELECT s.market, s.side, s.league = p.league, p.games, p.hits, p.rate
    FROM sides s JOIN prices p USING (bet_option)
    WHERE s.price = 0 AND p.side <> s.side
),
found AS (
    SELECT market, side, max(rate) FILTER (WHERE own) AS league_rate,
           (((200 * sum(hits) + sum(games)) // (2 * sum(games)))::DECIMAL(18,0) * 0.01)::DECIMAL(3,2) AS all_rate
    FROM readings GROUP BY market, side
)
SELECT s.game_number, s.game_date, s.bet_option, s.home_team, s.away_team, s.odds_win, s.odds_draw, s.odds_lose,
       s.team_code, w.league_rate AS win_league_rate, d.league_rate AS draw_league_rate,
       l.league_rate AS lose_league_rate, w.all_rate AS win_all_rate, d.all_rate AS draw_all_rate,
       l.all_rate AS lose_all_rate
FROM slate s
LEFT JOIN found w ON w.market = s.market AND w.side = 'win'
LEFT JOIN found d ON d.market = s.market AND d.side = 'draw'
LEFT JOIN found l ON l.market = s.market AND l.side = 'lose'
