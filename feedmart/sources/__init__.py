"""Readers for the landed feeds."""
