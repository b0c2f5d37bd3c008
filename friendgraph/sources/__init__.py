"""Readers and writers: raw text lines, typed tables and versioned tables."""
