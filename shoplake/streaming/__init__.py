"""Structured Streaming jobs: landing, routing, continuous silver and live monitors."""
