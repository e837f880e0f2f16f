"""Product rankings and relationships between products."""
