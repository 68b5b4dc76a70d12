"""Checks and jobs bound to the order platform's tables."""
