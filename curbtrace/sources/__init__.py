"""Readers and writers for the fleet datasets."""
