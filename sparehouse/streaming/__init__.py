"""Structured Streaming jobs that update versioned tables as files arrive."""
