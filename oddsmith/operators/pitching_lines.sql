WITH l AS (
    SELECT s.id AS snapshot_id, s.a_code, s.h_code, b.home_line_id, b.away_line_id
    FROM {{latest_snapshots}} s JOIN boxscore_links b ON b.game_info_id = s.id
)
SELECT l.snapshot_id, 'HOME' AS side, l.h_code AS team_code, l.a_code AS opponent_code,
       l.home_line_id AS line_id, p.hit, p.ab, p.er, p.inn
FROM l JOIN pitching p ON p.id = l.home_line_id
UNION ALL
SELECT l.snapshot_id, 'AWAY', l.a_code, l.h_code, l.away_line_id, p.hit, p.ab, p.er, p.inn
FROM l JOIN pitching p ON p.id = l.away_line_id
