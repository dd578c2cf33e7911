"""Structured Streaming jobs: keep reports current as rows arrive.

All three use the checkpoint folder for exactly-once progress: a restarted
query resumes after the last committed batch, so no input row is lost or
counted twice. No watermark is set: late rows count whenever they arrive.
"""

from seatplan.streaming.jobs import (
    INTENT_COUNTS_SCHEMA,
    file_stream,
    read_latest,
    read_pairs,
    start_application_registrations_stream,
    start_capacity_stream,
    start_intent_counts_stream,
    start_new_students_stream,
)

__all__ = [
    "INTENT_COUNTS_SCHEMA",
    "file_stream",
    "read_latest",
    "read_pairs",
    "start_application_registrations_stream",
    "start_capacity_stream",
    "start_intent_counts_stream",
    "start_new_students_stream",
]
