"""Structured Streaming versions of the cleaning job and its reports."""
