"""Streaming of taxolink."""
