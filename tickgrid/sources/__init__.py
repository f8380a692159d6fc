"""Readers and writers: raw trade files, stored matrices and job result files."""
