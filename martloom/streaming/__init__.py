"""Streaming jobs that incrementally update tables from incoming files.

Each job owns a folder containing its tables and checkpoint. `catch_up` processes the data that
has arrived since the previous call and then returns, so any scheduler can run it. Replaying a
batch after a failure is idempotent.
"""
