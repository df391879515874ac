"""Structured Streaming jobs of the message flow."""
