"""Structured Streaming sources, transforms and runners for the live feeds."""
