"""Readers and writers of log files, log tables and message topics."""
