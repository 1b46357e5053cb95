"""Structured Streaming jobs that keep the catalogue current as dump files arrive."""
