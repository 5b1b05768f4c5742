"""Structured Streaming jobs that keep facts current from landed rows."""
