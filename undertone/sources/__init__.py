"""Data sources and sinks: folders, databases, document collections and dictionary files."""
