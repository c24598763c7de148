WITH v AS (
    SELECT *, coalesce(pick_result = '경기 전' AND pick_id >= 18 AND res IS NOT NULL, false) AS go,
           CASE WHEN rtrim(res) = '취소' THEN '취소' WHEN lower(rtrim(res)) = lower(rtrim(selection)) THEN '적중' ELSE '비적중' END AS outcome
    FROM {{settled_view}}
)
SELECT pick_id,
       CASE WHEN go THEN outcome ELSE pick_result END AS pick_result,
       CASE WHEN go THEN res ELSE game_result END AS game_result,
       CASE WHEN go THEN TIMESTAMP '2026-04-26 12:00:00' ELSE update_dt END AS update_dt
FROM v
