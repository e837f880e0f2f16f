"""Batch reports over the persisted ad log."""
