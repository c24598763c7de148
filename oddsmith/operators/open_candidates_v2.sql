-- Refund-rule candidates the user does not already hold.
SELECT * FROM {{candidates_v2}} c
WHERE NOT EXISTS (
    SELECT 1 FROM picks p
    WHERE lower(rtrim(p.user_id)) = lower(rtrim(c.user_id))
      AND lower(rtrim(p.year)) = '2026'
      AND lower(rtrim(p.round)) = lower(rtrim(c.round))
      AND lower(rtrim(p.game_number)) = lower(rtrim(c.game_number))
      AND lower(rtrim(p.league)) = lower(rtrim(c.league))
      AND lower(rtrim(p.sport_type)) = lower(rtrim(c.sport_type))
      AND lower(rtrim(p.bet_option)) = lower(rtrim(c.bet_option))
      AND lower(rtrim(p.selection)) = lower(rtrim(c.selection))
)
