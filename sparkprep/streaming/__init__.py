"""Structured Streaming versions of the ingestion and audit jobs.

Audits must never drop late data, so streaming state cannot be expired with a watermark. These jobs therefore
persist their state in tables, and every write is safe to replay after a crash.
"""
