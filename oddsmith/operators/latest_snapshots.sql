SELECT gdate, a_code, h_code, max(id) AS id
FROM game_snapshots WHERE gdate BETWEEN 20260414 AND 20260426
GROUP BY gdate, a_code, h_code
