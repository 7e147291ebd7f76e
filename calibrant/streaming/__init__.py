"""Structured Streaming jobs for serving, monitoring and recalibration.

Each job stores its outputs and checkpoints in one folder. When restarted on that folder, it resumes
without losing or duplicating rows. No job uses a watermark, so late data is never dropped.
"""
