"""Structured Streaming jobs over the live ticket sales feed."""
