"""Time on page and page transition analysis."""
