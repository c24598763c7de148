-- multiplier = round((total - 300) / 300, 3) + 1, half away from zero, on
-- integers: x = (total - 300) in thousandths, thousandths of x/300 = x/300.
WITH s AS (SELECT team_code, sum(score)::DECIMAL(12,3) AS total FROM {{team_factors}} GROUP BY team_code),
x AS (SELECT team_code, total, ((total - 300) * 1000)::BIGINT AS d FROM s)
SELECT team_code, total,
       (sign(d) * ((2 * abs(d) + 300) // 600)::DECIMAL(18,0) * 0.001 + 1)::DECIMAL(8,3) AS multiplier
FROM x
