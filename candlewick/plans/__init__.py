"""Whole jobs over a folder of tables, the command line, and run folders."""
