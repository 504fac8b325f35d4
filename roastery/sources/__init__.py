"""Readers and writers for feed tables, menu CSV lines and the product table."""
