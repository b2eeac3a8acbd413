"""Structured Streaming jobs: the checkpointed consumer that lands topic messages in the lake,
and continuous versions of the cleaning and reporting steps."""
