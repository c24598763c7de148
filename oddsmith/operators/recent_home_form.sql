WITH g AS (
    SELECT home_team_code, winner,
           row_number() OVER (PARTITION BY home_team_code
                              ORDER BY try_strptime(game_date, '%Y-%m-%d') DESC NULLS LAST,
                                       away_team_code ASC NULLS FIRST, winner ASC NULLS FIRST) AS rn
    FROM games
)
SELECT home_team_code AS team_code,
       count(*) FILTER (WHERE winner = 'HOME')::BIGINT AS wins,
       (count(*) FILTER (WHERE winner = 'HOME') * 10)::BIGINT AS score
FROM g
WHERE rn <= 10 AND home_team_code IN (SELECT team_code FROM teams)
GROUP BY home_team_code
