"""Domain-independent utilities: file system access, checkpointing, skew-tolerant joins and ranking."""
