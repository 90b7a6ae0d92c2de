"""Structured Streaming jobs. Each stores its checkpoint next to its output and resumes from it after a restart.

No job uses a watermark: corrections arrive weeks late and outcomes months late, and none may be dropped.
"""
