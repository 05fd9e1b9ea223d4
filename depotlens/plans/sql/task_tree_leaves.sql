-- Tasks whose id is no row's parent id.
SELECT task_id, parent_id, task_type, status, hours FROM tasks
WHERE upper(trim(task_id)) NOT IN (SELECT upper(trim(parent_id)) FROM tasks WHERE parent_id IS NOT NULL)
