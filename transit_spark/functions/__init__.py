"""Column expressions shared by the jobs: clock arithmetic and strict typing."""
