"""Structured Streaming jobs that update the warehouse's ``live`` schema as files arrive."""
