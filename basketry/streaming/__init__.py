"""Structured Streaming versions of the live jobs (carts, sessions, products, users)."""
