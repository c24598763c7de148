-- Every distinct past market judged by rates of its own league, sport, option and
-- exact price over earlier calendar days; rates rounded half up in whole numbers.
WITH judged AS (
    SELECT DISTINCT * FROM market_results
    WHERE bet_option IN ('핸디캡', '일반') AND game_date IS NOT NULL AND odds_win > 0 AND odds_lose > 0
      AND rtrim(game_result) <> '경기전'
), rated AS (
    SELECT j.*,
           (SELECT (200 * count(*) FILTER (WHERE h.game_result = '승' AND h.bet_option = '핸디캡') + count(*)) // nullif(2 * count(*), 0)
            FROM market_results h
            WHERE h.sport_type = j.sport_type AND h.bet_option = j.bet_option AND h.league = j.league
              AND h.odds_win = j.odds_win AND h.game_date::DATE < j.game_date::DATE) AS win_pct,
           (SELECT (200 * count(*) FILTER (WHERE h.game_result = '패' AND h.bet_option = '핸디캡') + count(*)) // nullif(2 * count(*), 0)
            FROM market_results h
            WHERE h.sport_type = j.sport_type AND h.bet_option = j.bet_option AND h.league = j.league
              AND h.odds_lose = j.odds_lose AND h.game_date::DATE < j.game_date::DATE) AS lose_pct
    FROM judged j
), picked AS (
    SELECT *, CASE WHEN win_pct BETWEEN 60 AND 99 THEN '승' WHEN lose_pct BETWEEN 60 AND 99 THEN '패' END AS pick
    FROM rated
), settled AS (
    SELECT date_trunc('month', game_date)::DATE AS month, league,
           CASE WHEN rtrim(game_result) = '취소' THEN 'cancel' WHEN rtrim(game_result) = pick THEN 'hit' ELSE 'miss' END AS state,
           CASE pick WHEN '승' THEN odds_win ELSE odds_lose END AS price
    FROM picked WHERE pick IS NOT NULL
)
SELECT month, league, count(*)::BIGINT AS picks,
       count(*) FILTER (WHERE state = 'hit')::BIGINT AS hits,
       count(*) FILTER (WHERE state = 'miss')::BIGINT AS misses,
       count(*) FILTER (WHERE state = 'cancel')::BIGINT AS cancels,
       ((20000 * count(*) FILTER (WHERE state = 'hit') + count(*) FILTER (WHERE state <> 'cancel'))
        // nullif(2 * count(*) FILTER (WHERE state <> 'cancel'), 0))::DECIMAL(18,0) * 0.0001 AS hit_rate,
       (coalesce(sum(price - 1) FILTER (WHERE state = 'hit'), 0) - count(*) FILTER (WHERE state = 'miss'))::DECIMAL(14,2) AS profit
FROM settled
GROUP BY month, league
