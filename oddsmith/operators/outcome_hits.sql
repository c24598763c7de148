-- Three rows per history row: each side's price and its two hit flags.
WITH f AS {{analysis_flags}}
SELECT year, round, game_number, league, sport_type, bet_option, 'win' AS side, odds_win AS odds, w_cnt AS count_hit, w_rate AS rate_hit FROM f
UNION ALL
SELECT year, round, game_number, league, sport_type, bet_option, 'draw', odds_draw, d_cnt, d_rate FROM f
UNION ALL
SELECT year, round, game_number, league, sport_type, bet_option, 'lose', odds_lose, l_cnt, l_rate FROM f
