"""Readers and writers for declared input tables, sheets, keyed tables and shared scratch space."""
