"""Readers and writers: tables, CSV and JSON Lines zones, and raw file trees."""
