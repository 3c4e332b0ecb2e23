"""Subscribers, profiles and segments."""
