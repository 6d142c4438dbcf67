"""Jobs: read a snapshot from a path, run operators, return or publish results."""
