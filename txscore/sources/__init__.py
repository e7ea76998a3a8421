"""Utilities for reading input tables and model releases, and for publishing outputs."""
