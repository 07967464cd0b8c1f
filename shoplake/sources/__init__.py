"""Readers, the message envelope parser and sinks."""
