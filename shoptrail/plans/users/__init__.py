"""User activity, profiles, scores and identities."""
