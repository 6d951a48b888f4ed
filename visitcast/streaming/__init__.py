"""Structured Streaming jobs that update tables and models as files arrive."""
