"""Readers and writers: landed feed documents, the event topic, and catalog tables."""
