-- One rename per (old team, league spelling): the smallest (team, league) target.
WITH a AS (
    SELECT team_name_before, team_name, league_name, unnest([league_name_before, league_name]) AS lk
    FROM team_aliases
),
r AS (
    SELECT lower(rtrim(team_name_before)) AS kt, lower(rtrim(lk)) AS kl, team_name, league_name,
           row_number() OVER (PARTITION BY lower(rtrim(team_name_before)), lower(rtrim(lk))
                              ORDER BY team_name NULLS FIRST, league_name NULLS FIRST) AS rn
    FROM a WHERE team_name_before IS NOT NULL AND lk IS NOT NULL
)
SELECT kt, kl, team_name, league_name FROM r WHERE rn = 1
