"""Jobs that write tables. An interrupted job never leaves a partially written table marked as complete."""
