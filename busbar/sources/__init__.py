"""Readers and parsers that turn input tables, raw API responses and scoring requests into typed rows."""
