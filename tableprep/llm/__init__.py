"""Operators that clean, deduplicate, pack and format text for training language models."""
