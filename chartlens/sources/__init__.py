"""Readers, parsers and writers for job inputs and outputs."""
