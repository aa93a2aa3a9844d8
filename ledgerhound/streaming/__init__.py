"""Structured Streaming jobs. Input is processed exactly once across restarts with the same ``output_dir``."""
