WITH RECURSIVE e AS (
    SELECT trim(team_name_before) AS src, min(trim(team_name)) AS dst
    FROM team_aliases WHERE team_name_before IS NOT NULL AND team_name IS NOT NULL
    GROUP BY 1
),
walk(old_name, cur, hops, seen) AS (
    SELECT src, dst, 1, [src, dst] FROM e
    UNION ALL
    SELECT w.old_name, e.dst, w.hops + 1, list_append(w.seen, e.dst)
    FROM walk w JOIN e ON w.cur = e.src
    WHERE NOT list_contains(w.seen, e.dst)
)
SELECT old_name, arg_max(cur, hops) AS final_name, max(hops)::INT AS hops
FROM walk GROUP BY old_name
