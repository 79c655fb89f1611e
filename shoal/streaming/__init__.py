"""Structured Streaming forms of the jobs: event time and watermarks, resumable queries with
checkpoints, stateful per-key operators, and the stream jobs themselves."""
