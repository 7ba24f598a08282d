"""Readers for landed vendor pages, spreadsheet exports, lookups and stored raw orders."""
