"""Readers for the platform's landed tables, feeds and message topics."""
