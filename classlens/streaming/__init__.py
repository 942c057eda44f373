"""Structured Streaming versions of the adoption report, the enrolment load audit and the
restatement merge. Progress and aggregation state live in a checkpoint location, so a
stopped job restarts where it left off without losing or recounting rows."""
