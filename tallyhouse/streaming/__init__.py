"""Streaming versions of the warehouse jobs.

No job sets a watermark, so late data is never dropped. Every sink is idempotent, so results do not
depend on batch boundaries, arrival order or restarts.
"""
