"""Column expressions for timestamps, geometry, sketches and message formatting."""
