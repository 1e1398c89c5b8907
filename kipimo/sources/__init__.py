"""Readers and writers: raw tables, CSV folders, workbooks and the warehouse."""
