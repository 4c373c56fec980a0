"""Structured Streaming jobs over arriving ledger, audit and request files."""
