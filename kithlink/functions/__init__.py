"""Column expressions that perform no I/O or shuffles."""
