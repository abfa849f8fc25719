"""Streaming jobs. Each maintains tables in its own folder and applies every micro-batch exactly once."""
