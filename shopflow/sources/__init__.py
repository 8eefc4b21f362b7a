"""Readers for the shop's tables and the order service's JSON log files."""
