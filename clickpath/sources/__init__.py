"""Readers and writers: exported tables, message topics, key-ordered stores and the shared folder."""
