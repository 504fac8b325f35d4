"""Structured Streaming forms of the operators: the same column logic over
``readStream`` sources, with watermarks, checkpointed state and replay-safe sinks."""
