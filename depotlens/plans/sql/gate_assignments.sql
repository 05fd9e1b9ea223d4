-- Areas and loading docks assigned to users.
SELECT g.config_id, upper(trim(g.division)) AS division, user_name, full_name, region, upper(trim(g.area)) AS area,
       g.dock_id, g.dock_name, g.created_at
FROM (SELECT user_name, full_name, region, unnest(gates) AS g FROM users)
