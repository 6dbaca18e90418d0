"""Standardise user-entered addresses and diagnose match failures."""
