"""End-to-end batch jobs that read inputs and persist results.

Every `output` is a `CommitLog`: a rerun supersedes or extends the previous result, and an
interrupted run leaves it unchanged.
"""
