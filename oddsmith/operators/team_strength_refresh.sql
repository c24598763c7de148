WITH f AS {{team_factors}}, s AS {{team_strength}},
w AS (
    SELECT team_code,
           sum(score) FILTER (WHERE factor = 'recent_form')::DECIMAL(12,3) AS form_score,
           sum(score) FILTER (WHERE factor = 'batting')::DECIMAL(12,3) AS batting_score,
           sum(score) FILTER (WHERE factor = 'era')::DECIMAL(12,3) AS era_score,
           sum(score) FILTER (WHERE factor = 'head_to_head')::DECIMAL(12,3) AS h2h_score,
           sum(score) FILTER (WHERE factor = 'runs_scored')::DECIMAL(12,3) AS scored_score,
           sum(score) FILTER (WHERE factor = 'runs_allowed')::DECIMAL(12,3) AS allowed_score
    FROM f GROUP BY team_code
)
SELECT t.team_code, w.form_score, w.batting_score, w.era_score, w.h2h_score, w.scored_score,
       w.allowed_score, s.total, s.multiplier
FROM teams t LEFT JOIN w ON w.team_code = t.team_code LEFT JOIN s ON s.team_code = t.team_code
