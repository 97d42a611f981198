"""Structured Streaming jobs. Each job resumes from its checkpoint without data loss or duplicates."""
