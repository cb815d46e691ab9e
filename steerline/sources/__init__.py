"""Readers that turn folders of files and archive tables into typed records."""
