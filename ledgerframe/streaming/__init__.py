"""Incremental jobs over folders of arriving files."""
