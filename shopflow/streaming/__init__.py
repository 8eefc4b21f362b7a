"""Structured Streaming versions of the intake, login and gateway jobs."""
