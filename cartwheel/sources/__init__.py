"""Readers: warehouse tables, flat files, landed uploads and the message queue."""
