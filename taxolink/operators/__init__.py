"""Operators of taxolink."""
