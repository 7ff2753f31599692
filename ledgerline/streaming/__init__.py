"""Streaming jobs over the transaction change feed."""
