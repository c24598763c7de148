-- Distinct open markets (with their number of copies) as one row per side,
-- with the price looked up for that side (a draw price of 0 or 1 is not).
WITH m AS (
    SELECT game_number, sport_type, league, bet_option, home_team, away_team,
           odds_win, odds_draw, odds_lose, round, count(*) AS n
    FROM markets WHERE deadline_date > TIMESTAMP '2026-04-26 12:00:00'
    GROUP BY ALL
)
SELECT *, 'win' AS side, odds_win AS odds, odds_win AS lookup FROM m
UNION ALL
SELECT *, 'draw', odds_draw, CASE WHEN odds_draw NOT IN (0, 1) THEN odds_draw END FROM m
UNION ALL
SELECT *, 'lose', odds_lose, odds_lose FROM m
