"""Readers for the raw tables and the parser of the text order export."""
