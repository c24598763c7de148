WITH f AS {{analysis_flags}}
SELECT bet_option, game_result, count(*)::BIGINT AS rows,
       bool_or(w_cnt OR d_cnt OR l_cnt OR coalesce(game_result IN ('취소', '경기전'), false)) AS recognised
FROM f GROUP BY bet_option, game_result
