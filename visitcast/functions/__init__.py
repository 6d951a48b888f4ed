"""Reusable column expressions that centralize shared business definitions."""
