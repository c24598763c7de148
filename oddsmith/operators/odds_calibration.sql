SELECT sport_type, bet_option, (floor(odds_win * 10) / 10)::DECIMAL(8,1) AS band,
       count(*)::BIGINT AS games,
       count(*) FILTER (WHERE game_result = '승')::BIGINT AS wins,
       (count(*) FILTER (WHERE game_result = '승'))::DOUBLE / count(*) AS observed,
       avg(1.0 / odds_win::DOUBLE) AS implied
FROM market_results
WHERE odds_win > 0 AND game_result IN ('승', '패')
GROUP BY ALL
