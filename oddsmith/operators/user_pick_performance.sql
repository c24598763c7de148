WITH s AS (
    SELECT user_id,
           count(*) FILTER (WHERE pick_result = '적중') AS hits,
           count(*) FILTER (WHERE pick_result = '비적중') AS misses,
           count(*) FILTER (WHERE pick_result = '취소') AS cancels,
           sum(CASE WHEN pick_result = '적중' THEN
                    (CASE selection WHEN '승' THEN odds_win WHEN '패' THEN odds_lose END) - 1 END) AS won
    FROM picks WHERE pick_result IN ('적중', '비적중', '취소')
    GROUP BY user_id
)
SELECT user_id, hits::BIGINT AS hits, misses::BIGINT AS misses, cancels::BIGINT AS cancels,
       CASE WHEN hits + misses > 0 THEN
            (((20000 * hits + (hits + misses)) // (2 * (hits + misses)))::DECIMAL(18,0) * 0.0001)::DECIMAL(6,4) END AS hit_rate,
       (coalesce(won, 0) - misses)::DECIMAL(14,2) AS profit
FROM s
