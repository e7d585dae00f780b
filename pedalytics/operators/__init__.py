"""Reusable distributed building blocks composed from DataFrame operations."""
