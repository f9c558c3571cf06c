"""Jobs that modify a store. Each is idempotent and commits all of its tables atomically.

Functions that take a `Store` commit their changes. `stage_...` functions take a version and return
an uncommitted draft, so that streams and replays can combine several steps in one commit.
"""
