"""Structured Streaming jobs over arriving ledger and order rows."""
