-- Every action at its process's latest action time, ties kept.
WITH a AS (SELECT DISTINCT action_id, upper(trim(process_id)) AS process_id, acted_at, level, action FROM workflow_actions)
SELECT action_id, process_id, acted_at, level, action
FROM a WHERE acted_at = (SELECT max(b.acted_at) FROM a b WHERE b.process_id = a.process_id)
