"""Column expressions shared by the jobs: exact decimal arithmetic, bands, sort keys."""
