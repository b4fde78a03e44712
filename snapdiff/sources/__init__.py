"""Readers for the landing-zone tables, directory listings and fixed-width
text files."""
