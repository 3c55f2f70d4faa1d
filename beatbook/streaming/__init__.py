"""Structured Streaming jobs that keep stored tables up to date.

Late data is never dropped, so none of the jobs uses a watermark. Each job resumes from the
checkpoint in its output directory without losing or duplicating rows.
"""
