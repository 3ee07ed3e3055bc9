"""Structured Streaming jobs over the message topics and stored tables.

Every query is checkpointed in the shared folder, so a restart resumes from
the committed source offsets and never emits a committed batch twice.
"""
