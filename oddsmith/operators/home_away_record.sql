WITH s AS {{season_games}}
SELECT t.team_code,
       (SELECT count(*) FROM s WHERE s.home_team_code = t.team_code)::BIGINT AS home_games,
       (SELECT count(*) FROM s WHERE s.home_team_code = t.team_code AND s.winner = 'HOME')::BIGINT AS home_wins,
       (SELECT count(*) FROM s WHERE s.away_team_code = t.team_code)::BIGINT AS away_games,
       (SELECT count(*) FROM s WHERE s.away_team_code = t.team_code AND s.winner = 'AWAY')::BIGINT AS away_wins
FROM teams t
