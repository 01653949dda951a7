SELECT * FROM task_sessions
