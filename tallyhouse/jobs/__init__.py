"""Batch jobs that keep stored tables up to date.

Each job commits its tables atomically with its progress, so it can be interrupted at any point
and rerun without losing or duplicating work.
"""
