"""Raw extracts in, schema-checked DataFrames out."""

from .tables import (SchemaMismatch, Sources, load_sources, read_sources, read_table,
                     sources_from_frames, table_path)

__all__ = ["SchemaMismatch", "Sources", "load_sources", "read_sources", "read_table",
           "sources_from_frames", "table_path"]
