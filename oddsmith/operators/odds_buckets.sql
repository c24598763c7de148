-- Price buckets: games, count-rule hits, rate-rule hit rate (half up, integer arithmetic).
WITH u AS {{outcome_hits}}
SELECT sport_type, bet_option, league, side, odds,
       count(*)::BIGINT AS games,
       count(*) FILTER (WHERE count_hit)::BIGINT AS hits,
       (((200 * count(*) FILTER (WHERE rate_hit) + count(*)) // (2 * count(*)))::DECIMAL(18,0) * 0.01)::DECIMAL(3,2) AS rate
FROM u
GROUP BY sport_type, bet_option, league, side, odds
