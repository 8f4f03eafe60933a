"""Readers for the landing tables, landing folders and the lake."""
