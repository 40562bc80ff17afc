"""Structured Streaming jobs: summary feeds into an additive sink, raw archives."""
