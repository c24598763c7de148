WITH a AS (SELECT opponent_code AS tc, sum(hit) AS h, sum(ab) AS ab FROM {{pitching_lines}} GROUP BY 1),
t AS (
    SELECT teams.team_code,
           CASE WHEN a.ab > 0 THEN (((2000 * a.h + a.ab) // (2 * a.ab))::DECIMAL(18,0) * 0.001)::DECIMAL(4,3) END AS avg
    FROM teams LEFT JOIN a ON a.tc = teams.team_code
)
SELECT team_code, avg, (avg * 330)::DECIMAL(10,3) AS score FROM t
