"""Readers and writers of the shop's tables, always with explicit schemas."""
