"""Column-level building blocks: patterns and expressions over text."""

from taxolink.functions import patterns, text

__all__ = ["patterns", "text"]
