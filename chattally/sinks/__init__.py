"""Table sinks that support incremental batch writes with concurrent reads."""
