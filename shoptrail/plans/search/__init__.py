"""Search analytics: keyword rankings, click attribution and autocomplete suggestions."""
