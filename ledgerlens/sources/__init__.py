"""Readers for the accounting extracts, exported reports and stored pages."""
