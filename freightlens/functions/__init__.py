"""Column expressions shared by the jobs (keys, dates, numbers, place names)."""
