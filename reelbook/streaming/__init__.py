"""Streaming jobs. Each consumes one landed table incrementally and maintains an output table.

No job uses a watermark, because rows can arrive days late and must not be dropped. Results are
independent of arrival order and micro-batch boundaries. When restarted with the same `output`,
a job resumes from its checkpoint without data loss or duplicates.
"""
