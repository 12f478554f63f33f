"""Structured Streaming jobs: ad clicks, web visits, app logs and card transactions."""
