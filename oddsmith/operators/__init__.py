"""DataFrame operators: pure functions from input frames to output frames."""
