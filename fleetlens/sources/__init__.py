"""Readers and writers: declared-schema tables, the meter store, inventory sources and sinks."""
