"""Whole jobs that read a folder of line tables and run one task end to end."""
