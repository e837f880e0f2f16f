"""Declared schemas, readers and decoders for the shop's tables and feeds."""
