"""Column expressions shared by the jobs: time keys, cleaning and physics."""
