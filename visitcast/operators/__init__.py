"""Reusable DataFrame operators. Input tables, periods and models are supplied by ``plans``."""
