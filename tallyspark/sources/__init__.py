"""Readers and writers for the sales store and the raw export."""
