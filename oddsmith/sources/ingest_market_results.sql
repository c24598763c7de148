SELECT * FROM market_results
WHERE year IS NOT NULL AND round IS NOT NULL AND game_number IS NOT NULL AND league IS NOT NULL
  AND sport_type IS NOT NULL AND bet_option IS NOT NULL
  AND coalesce(odds_win >= 0, true) AND coalesce(odds_draw >= 0, true) AND coalesce(odds_lose >= 0, true)
