"""Readers for account tables and landed API responses."""
