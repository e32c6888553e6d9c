"""Readers and writers: text lines, delimited and keyed-JSON files, TSV sinks."""
