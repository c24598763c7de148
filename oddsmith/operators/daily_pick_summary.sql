SELECT create_dt::DATE AS day, prod_id, count(*)::BIGINT AS issued,
       count(*) FILTER (WHERE pick_result IN ('적중', '비적중'))::BIGINT AS settled,
       count(*) FILTER (WHERE pick_result = '적중')::BIGINT AS hits,
       CASE WHEN count(*) FILTER (WHERE pick_result IN ('적중', '비적중')) > 0 THEN
            (count(*) FILTER (WHERE pick_result = '적중'))::DOUBLE
            / count(*) FILTER (WHERE pick_result IN ('적중', '비적중')) END AS hit_rate
FROM picks GROUP BY ALL
