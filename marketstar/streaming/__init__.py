"""Streaming loads of the star schema from landing folders."""
