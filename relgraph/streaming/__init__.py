"""Structured Streaming versions of the edge and vertex builds."""
