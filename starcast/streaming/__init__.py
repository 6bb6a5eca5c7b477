"""Streaming jobs that incrementally update a result as files arrive in a table's folder.

Each job processes all new files and returns the current result. Given a trigger ``interval`` such
as ``"1 minute"``, it keeps polling for files until it is stopped. When restarted with the same
``output_dir``, it resumes with exactly-once semantics.
"""
