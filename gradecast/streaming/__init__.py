"""Structured Streaming jobs that incrementally update tables as exports, forms and reports arrive.

Each job stores its checkpoint and tables in one ``state_dir``. When restarted with that directory, it resumes with
exactly-once semantics. Results are independent of batch boundaries and arrival order.
"""
