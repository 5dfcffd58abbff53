"""Readers and writers for the stored tables, raw uploads and stores."""
