"""Readers for raw files, landed payloads, processed tables and HTTP responses."""
