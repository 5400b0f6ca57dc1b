"""Readers for the campaign's inputs: stored tables, result folders and archives."""
