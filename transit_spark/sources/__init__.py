"""Readers for stored tables and landed feed archives."""
