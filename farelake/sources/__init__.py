"""Readers and writers: table folders, the partitioned snapshot lake, search CSVs and exports."""
