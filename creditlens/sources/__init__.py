"""Table sources, declared schemas, checkpoints and sinks."""
