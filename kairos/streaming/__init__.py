"""The scheduling jobs over an append-only request log, with Structured Streaming."""
