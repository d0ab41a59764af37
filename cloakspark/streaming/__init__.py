"""Continuous versions of the exports, the retry filter and the order upserts (Structured Streaming)."""
