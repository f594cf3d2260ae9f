"""Structured Streaming jobs that incrementally update tables as files arrive.

Telemetry can arrive months late and must still be processed, so no job drops rows by event-time watermark.
Without a watermark, Spark's state store would grow without bound. The jobs instead keep their state in
stored tables partitioned by month, and each micro-batch reads and overwrites only the affected partitions.
Each table records its stream and last committed batch, so replaying a batch is idempotent.
"""
