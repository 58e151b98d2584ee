"""Operators from DataFrame to lazy DataFrame."""
