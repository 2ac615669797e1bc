"""Structured Streaming jobs that incrementally update tables as report or contract files arrive."""
