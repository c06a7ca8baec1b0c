"""Structured Streaming jobs over readings and CSV exports landing as files."""
