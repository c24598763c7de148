SELECT t.team_code, r.conceded AS avg,
       ((CASE WHEN r.conceded >= 10 THEN 10 ELSE r.conceded END) * -10)::DECIMAL(8,1) AS score
FROM teams t LEFT JOIN {{season_runs}} r ON r.nm = split_part(t.team_name, ' ', 1)
