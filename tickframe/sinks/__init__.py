"""Typed tables on shared storage, with atomic write operations."""
