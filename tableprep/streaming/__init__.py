"""Structured Streaming versions of the sensor and weather jobs."""
