"""Shared test utilities: table builders, edge-case rows, and reference implementations."""
