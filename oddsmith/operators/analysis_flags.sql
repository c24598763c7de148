-- Every market_results row with its six hit flags under the analysis rules
-- (count and rate rule for win, draw and lose).
SELECT *,
    coalesce((game_result = '승' AND bet_option IN ('승패','핸디캡','승1패','승5패','승무패','전반 승무패','전반 핸디캡','소수핸디캡'))
             OR (game_result = '언더' AND bet_option IN ('언더오버','전반 언더오버')), false) AS w_cnt,
    coalesce((game_result = '승' AND bet_option IN ('승패','핸디캡','승1패','승5패','승무패','전반 승무패','전반 핸디캡','소수핸디캡'))
             OR (game_result = '언더' AND bet_option IN ('언더오버','전반 언더오버')), false) AS w_rate,
    coalesce((game_result = '무' AND bet_option IN ('승패','핸디캡','승무패','전반 승무패','전반 핸디캡','소수핸디캡'))
             OR (game_result IN ('1','①') AND bet_option = '승1패')
             OR (game_result IN ('5','⑤') AND bet_option = '승5패'), false) AS d_cnt,
    coalesce((game_result = '무' AND bet_option IN ('승패','핸디캡'))
             OR (game_result IN ('1','①') AND bet_option = '승1패')
             OR (game_result IN ('5','⑤') AND bet_option = '승5패'), false) AS d_rate,
    coalesce((game_result = '패' AND bet_option IN ('승패','핸디캡','승1패','승5패','승무패','전반 승무패','전반 핸디캡','소수핸디캡'))
             OR (game_result = '오버' AND bet_option IN ('언더오버','전반 언더오버')), false) AS l_cnt,
    coalesce((game_result = '패' AND bet_option IN ('승패','핸디캡','승1패','승5패'))
             OR (game_result = '오버' AND bet_option IN ('언더오버','전반 언더오버')), false) AS l_rate
FROM market_results
