"""Typed table loaders, delimited-text readers and text sinks."""
