"""Readers and writers for the stored league tables."""
