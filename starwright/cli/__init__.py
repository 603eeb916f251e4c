"""Command-line interface for running the library's jobs against a lakehouse directory."""
