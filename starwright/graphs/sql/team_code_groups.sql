-- Each team name with the lowest name that shared nation codes lead to.
WITH RECURSIVE uses AS (SELECT DISTINCT team, noc FROM source_data WHERE team IS NOT NULL),
reached(team, other) AS (
    SELECT team, team FROM uses
    UNION
    SELECT reached.team, far.team
    FROM reached JOIN uses near ON near.team = reached.other JOIN uses far ON far.noc = near.noc
)
SELECT reached.team, min(other) AS group_team, count(DISTINCT other) AS teams,
    count(DISTINCT noc) AS codes
FROM reached JOIN uses ON uses.team = reached.other
GROUP BY reached.team
