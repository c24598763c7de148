"""Structured Streaming forms of settlement and market analysis."""
