"""Readers for stored tables, message topics and text exports."""
