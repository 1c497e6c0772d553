"""Structured Streaming jobs over the event and rate feeds.

Each job reads its table as a file stream with the declared schema, keeps a checkpoint
under the session's checkpoint folder, and can be stopped and restarted at any point:
the file source, the checkpointed state and the sinks together make every run
exactly-once. ``run_*`` helpers drain what is available (``availableNow``) and return
the stored result.
"""
