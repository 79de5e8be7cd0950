"""Structured Streaming jobs that incrementally update stored results as data arrives.

Each job keeps its checkpoint and tables in one folder. Restarting it with the same folder resumes
from the checkpoint without losing or duplicating rows.
"""
