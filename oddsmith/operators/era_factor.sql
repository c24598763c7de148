-- era in hundredths = round(900 * er / innings_in_hundredths), half up.
WITH a AS (SELECT team_code AS tc, sum(er) AS er, (sum(inn) * 100)::BIGINT AS inn100
           FROM {{pitching_lines}} GROUP BY 1),
t AS (
    SELECT teams.team_code,
           CASE WHEN a.inn100 > 0 THEN
                (((2 * 90000 * a.er + a.inn100) // (2 * a.inn100))::DECIMAL(18,0) * 0.01)::DECIMAL(6,2) END AS era
    FROM teams LEFT JOIN a ON a.tc = teams.team_code
)
SELECT team_code, era, (100 - (era - 3.85) * 15)::DECIMAL(10,2) AS score FROM t
