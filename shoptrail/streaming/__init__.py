"""Structured Streaming jobs over the ad log, the action table and plain text feeds."""
