"""Readers for exports and settings, and writers for results."""
