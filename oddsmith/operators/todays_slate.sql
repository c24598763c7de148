SELECT m.game_number, m.game_date, m.bet_option, m.home_team, m.away_team,
       m.odds_win, m.odds_draw, m.odds_lose, t.team_code, m.sport_type, m.league
FROM markets m JOIN teams t ON lower(rtrim(m.home_team)) = lower(rtrim(replace(t.team_name, ' ', '')))
WHERE m.sport_type = '야구' AND m.league = 'KBO' AND m.bet_option NOT IN ('SUM', '전반')
  AND m.deadline_date::DATE = DATE '2026-04-26'
