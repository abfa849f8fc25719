"""Readers and writers. Paths may be on any file system that Hadoop supports."""
