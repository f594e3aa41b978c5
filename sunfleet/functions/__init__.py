"""Column helpers for day ranges, time text, message rendering and search patterns."""
