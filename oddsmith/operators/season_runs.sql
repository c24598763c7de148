-- Per short name this season (all-star rows left out): runs scored and
-- conceded overall, at home and away, averaged per row and rounded to 0.1.
WITH s AS (
    SELECT * FROM scores
    WHERE gdate >= 20250322
      AND coalesce(h_name NOT IN ('드림', '나눔'), true) AND coalesce(a_name NOT IN ('드림', '나눔'), true)
),
u AS (
    SELECT h_name AS nm, true AS home, h_score AS rf, a_score AS ra FROM s
    UNION ALL
    SELECT a_name, false, a_score, h_score FROM s
),
a AS (
    SELECT nm, count(*) AS n, sum(rf) AS rf, sum(ra) AS ra,
           count(*) FILTER (WHERE home) AS hn, sum(rf) FILTER (WHERE home) AS hrf, sum(ra) FILTER (WHERE home) AS hra,
           count(*) FILTER (WHERE NOT home) AS an, sum(rf) FILTER (WHERE NOT home) AS arf, sum(ra) FILTER (WHERE NOT home) AS ara
    FROM u WHERE nm IS NOT NULL GROUP BY nm
)
SELECT nm,
       CASE WHEN n > 0 THEN (((20 * rf + n) // (2 * n))::DECIMAL(18,0) * 0.1)::DECIMAL(6,1) END AS scored,
       CASE WHEN hn > 0 THEN (((20 * hrf + hn) // (2 * hn))::DECIMAL(18,0) * 0.1)::DECIMAL(6,1) END AS home_scored,
       CASE WHEN an > 0 THEN (((20 * arf + an) // (2 * an))::DECIMAL(18,0) * 0.1)::DECIMAL(6,1) END AS away_scored,
       CASE WHEN n > 0 THEN (((20 * ra + n) // (2 * n))::DECIMAL(18,0) * 0.1)::DECIMAL(6,1) END AS conceded,
       CASE WHEN hn > 0 THEN (((20 * hra + hn) // (2 * hn))::DECIMAL(18,0) * 0.1)::DECIMAL(6,1) END AS home_conceded,
       CASE WHEN an > 0 THEN (((20 * ara + an) // (2 * an))::DECIMAL(18,0) * 0.1)::DECIMAL(6,1) END AS away_conceded
FROM a
