"""Structured Streaming jobs that incrementally update tables as statements, tickets and corrections arrive."""
