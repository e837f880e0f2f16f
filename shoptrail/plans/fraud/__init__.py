"""Click-fraud analysis over the stored ad log."""
