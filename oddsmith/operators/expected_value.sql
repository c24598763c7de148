WITH x AS (
    SELECT *, 'league' AS scope FROM {{league_hit_stats}}
    UNION ALL
    SELECT *, 'all' AS scope FROM {{overall_hit_stats}}
)
SELECT round, game_number, league, sport_type, bet_option, home_team, away_team, side, scope,
       odds, rate, ((rate * odds - 1) * 10000)::DECIMAL(14,2) AS ev
FROM x
