-- Decided win/lose rows with two different positive prices: how often the
-- side with the higher price won.
SELECT sport_type, league, bet_option,
       count(*)::BIGINT AS decided,
       count(*) FILTER (WHERE (odds_win > odds_lose AND game_result = '승')
                           OR (odds_lose > odds_win AND game_result = '패'))::BIGINT AS underdog_wins,
       (count(*) FILTER (WHERE (odds_win > odds_lose AND game_result = '승')
                            OR (odds_lose > odds_win AND game_result = '패')))::DOUBLE / count(*) AS underdog_rate
FROM market_results
WHERE game_result IN ('승', '패') AND odds_win > 0 AND odds_lose > 0 AND odds_win <> odds_lose
GROUP BY ALL
