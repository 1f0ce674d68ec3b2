"""Monitoring for the CDC feeds and bronze loads."""
