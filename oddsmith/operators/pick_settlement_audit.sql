WITH v AS (
    SELECT pick_id, pick_result AS stored,
           CASE WHEN res IS NULL THEN NULL WHEN rtrim(res) = '취소' THEN '취소'
                WHEN lower(rtrim(res)) = lower(rtrim(selection)) THEN '적중' ELSE '비적중' END AS expected
    FROM {{settled_view}}
    WHERE pick_result IN ('적중', '비적중', '취소')
)
SELECT * FROM v WHERE expected IS NULL OR expected <> stored
