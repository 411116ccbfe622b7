"""Table reads and result sinks."""
