"""Structured Streaming jobs that incrementally update tables as visits and campaign results arrive.

Late data is always processed, so there are no watermarks. Each micro-batch appends only its changes, reads only the
affected day or month partitions, and is committed atomically (see ``sources/store.py``).
"""
