"""Structured Streaming versions of the incremental jobs.

See ``revtrail.streaming.jobs`` for the jobs and ``revtrail.streaming.common``
for the keyed, partition-rewriting tables they maintain.
"""
