"""Scheduled jobs over a folder of raw tables, and their run settings."""
