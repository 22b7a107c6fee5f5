"""Structured Streaming forms of the jobs: per-batch and interval word counts,
feed publishing, bounded intake, previews and the stateful capture-stream consumer."""
