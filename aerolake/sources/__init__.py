"""Readers and writers: tables, the observation lake, snapshot files, the topic, the catalog."""
