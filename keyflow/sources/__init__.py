"""Readers: feed tables, file folders and generated ranges."""
