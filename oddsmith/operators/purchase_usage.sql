-- Paid purchases (any id) with quota, picks issued with a selection, refunds
-- (a miss or a cancelled game) and the next sequence number.
WITH u AS (
    SELECT pay_id, user_id, prod_id,
           count(*) FILTER (WHERE selection IS NOT NULL) AS issued,
           count(*) FILTER (WHERE selection IS NOT NULL
                            AND (coalesce(pick_result = '비적중', false) OR coalesce(game_result = '취소', false))) AS refunded,
           max(pick_seq) FILTER (WHERE selection IS NOT NULL) AS max_seq
    FROM picks GROUP BY pay_id, user_id, prod_id
)
SELECT p.pay_id, p.user_id, p.prod_id, pr.pick_mp,
       coalesce(pr.pick_cnt, 0)::BIGINT AS quota,
       coalesce(u.issued, 0)::BIGINT AS issued,
       coalesce(u.refunded, 0)::BIGINT AS refunded,
       (coalesce(u.max_seq, 0) + 1)::INT AS next_seq
FROM payments p
LEFT JOIN products pr ON p.prod_id = pr.prod_id
LEFT JOIN u ON p.pay_id = u.pay_id AND p.user_id = u.user_id AND p.prod_id = u.prod_id
WHERE lower(rtrim(p.status)) = 'paid'
