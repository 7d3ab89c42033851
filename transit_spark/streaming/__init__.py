"""Structured Streaming jobs over the board request stream and newly landed archives."""
