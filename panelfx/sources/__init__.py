"""Scans and sinks."""
from panelfx.sources.tables import read_dta, read_table, read_tsv, stage_table, write_tsv

__all__ = ["read_table", "read_tsv", "write_tsv", "stage_table", "read_dta"]
