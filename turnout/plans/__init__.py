"""Whole jobs and the named queries over a folder of landed tables."""
