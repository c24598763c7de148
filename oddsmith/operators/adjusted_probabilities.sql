-- p(side) in tenths, half away from zero, from V = (L + A) * m * 50 held in
-- units of 1e-5 (exact integers).
WITH r AS {{slate_hit_rates}}, s AS {{team_strength}},
v AS (
    SELECT r.*, s.multiplier,
           (((r.win_league_rate + r.win_all_rate) * s.multiplier * 50) * 100000)::BIGINT AS vw,
           (((r.lose_league_rate + r.lose_all_rate) * s.multiplier * 50) * 100000)::BIGINT AS vl
    FROM r JOIN s ON r.team_code = s.team_code
),
p AS (
    SELECT *, (sign(vw) * ((2 * abs(vw) + 10000) // 20000))::DECIMAL(18,0) * 0.1 AS pw,
              (sign(vl) * ((2 * abs(vl) + 10000) // 20000))::DECIMAL(18,0) * 0.1 AS pl
    FROM v
)
SELECT game_number, game_date, bet_option, home_team, away_team, odds_win, odds_draw, odds_lose,
       win_league_rate, draw_league_rate, lose_league_rate, win_all_rate, draw_all_rate, lose_all_rate,
       pw::DECIMAL(8,1) AS win_pct,
       (CASE WHEN bet_option IN ('승1패', '전반') THEN 100 - pw - pl END)::DECIMAL(8,1) AS draw_pct,
       (CASE WHEN bet_option IN ('일반', '핸디캡', '언더오버') THEN 100 - pw
             WHEN bet_option IN ('승1패', '전반') THEN pl END)::DECIMAL(8,1) AS lose_pct
FROM p
