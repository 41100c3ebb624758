"""Column expressions for timestamps, formatting, JSON events, response sections and hashing."""
