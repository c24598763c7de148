SELECT t.team_code, r.scored AS avg,
       ((CASE WHEN r.scored >= 10 THEN 10 ELSE r.scored END) * 10)::DECIMAL(8,1) AS score
FROM teams t LEFT JOIN {{season_runs}} r ON r.nm = split_part(t.team_name, ' ', 1)
