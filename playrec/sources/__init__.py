"""Readers and writers: raw line tables, topic logs and document collections."""

from playrec.sources.tables import read_lines_table, read_table, read_text_lines

__all__ = ["read_lines_table", "read_table", "read_text_lines"]
