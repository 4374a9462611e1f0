"""Column expressions shared by the jobs: everything here returns a ``Column``."""
