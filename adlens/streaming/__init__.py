"""Structured Streaming versions of the jobs whose inputs keep arriving.

Every stream reads files with a declared schema, keeps a checkpoint in the
shared folder and writes to a table, so a restart after a stop resumes
from the last committed batch without losing or repeating rows.
"""
