"""Column expressions for rendering and parsing record text."""
