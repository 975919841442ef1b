"""Readers and writers for dump files, typed tables and the shared scratch folder."""
