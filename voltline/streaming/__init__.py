"""Structured Streaming jobs: summaries kept current as fact rows arrive,
and the incremental load of landed workbooks."""
