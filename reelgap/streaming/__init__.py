"""Incrementally update lake tables from incoming files with Structured Streaming."""
