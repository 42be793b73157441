"""Column expressions shared by the jobs, independent of the session time zone and ANSI mode."""
