WITH a AS (
    SELECT *, CASE WHEN win_league_rate BETWEEN 0.60 AND 0.99 THEN '승'
                   WHEN lose_league_rate BETWEEN 0.60 AND 0.99 THEN '패' END AS selection
    FROM {{market_analysis}}
    WHERE bet_option IN ('핸디캡', '일반')
)
SELECT round, game_number, league, sport_type, bet_option, home_team, away_team,
       odds_win, odds_draw, odds_lose, selection,
       CASE WHEN selection = '승' THEN odds_win ELSE odds_lose END AS selected_odds
FROM a WHERE selection IS NOT NULL
