"""Readers for the landed source tables, the macro release text and API pages."""
