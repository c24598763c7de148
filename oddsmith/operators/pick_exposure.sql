-- Pending picks per market key and selection, compared ignoring case and
-- trailing spaces, with the latest deadline of the matching offered market.
WITH pending AS (
    SELECT lower(rtrim(year)) AS year, lower(rtrim(round)) AS round,
           lower(rtrim(game_number)) AS game_number, lower(rtrim(league)) AS league,
           lower(rtrim(sport_type)) AS sport_type, lower(rtrim(bet_option)) AS bet_option,
           lower(rtrim(selection)) AS selection, user_id, pay_id, pick_units
    FROM picks WHERE pick_result = '경기 전'
), totals AS (
    SELECT year, round, game_number, league, sport_type, bet_option, selection,
           count(*)::BIGINT AS pending,
           count(DISTINCT user_id)::BIGINT AS users,
           count(DISTINCT (user_id, pay_id)) FILTER (WHERE pay_id IS NOT NULL)::BIGINT AS purchases,
           sum(pick_units)::BIGINT AS units
    FROM pending GROUP BY ALL
), offered AS (
    SELECT lower(rtrim(year)) AS year, lower(rtrim(round)) AS round,
           lower(rtrim(game_number)) AS game_number, lower(rtrim(league)) AS league,
           lower(rtrim(sport_type)) AS sport_type, lower(rtrim(bet_option)) AS bet_option,
           max(deadline_date) AS deadline
    FROM markets GROUP BY ALL
)
SELECT t.*, o.deadline
FROM totals t LEFT JOIN offered o
  ON t.year = o.year AND t.round = o.round AND t.game_number = o.game_number
 AND t.league = o.league AND t.sport_type = o.sport_type AND t.bet_option = o.bet_option
