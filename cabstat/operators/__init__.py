"""Reusable DataFrame steps shared by the analyses."""
