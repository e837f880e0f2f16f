"""Sessions and visits: summaries, funnels, bot detection and sampling."""
