SELECT nm AS short_name, scored AS avg, home_scored AS home_avg, away_scored AS away_avg,
       rank() OVER (ORDER BY scored DESC NULLS LAST)::INT AS avg_rank,
       rank() OVER (ORDER BY home_scored DESC NULLS LAST)::INT AS home_rank,
       rank() OVER (ORDER BY away_scored DESC NULLS LAST)::INT AS away_rank
FROM {{season_runs}}
