"""Structured Streaming jobs over the intake feeds (``intake_streams``) and
the versioned snapshots their micro-batch merges write (``snapshots``)."""
