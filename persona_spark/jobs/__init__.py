"""Runnable jobs. Each takes a session and the folder holding the input tables and returns
the job's result DataFrame; jobs that write do so under the session's checkpoint folder."""
