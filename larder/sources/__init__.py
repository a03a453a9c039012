"""Inputs: landed source tables, cursor scans and the paged feed source."""
