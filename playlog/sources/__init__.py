"""Readers and writers: landed responses, stored tables, CSV, history exports."""
