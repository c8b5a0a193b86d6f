"""Sources of taxolink."""
