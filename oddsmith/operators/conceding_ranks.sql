SELECT nm AS short_name, conceded AS avg, home_conceded AS home_avg, away_conceded AS away_avg,
       rank() OVER (ORDER BY conceded ASC NULLS LAST)::INT AS avg_rank,
       rank() OVER (ORDER BY home_conceded ASC NULLS LAST)::INT AS home_rank,
       rank() OVER (ORDER BY away_conceded ASC NULLS LAST)::INT AS away_rank
FROM {{season_runs}}
