"""Readers and writers: input tables, raw extract lines, and result files."""
