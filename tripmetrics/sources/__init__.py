"""Inputs and outputs: raw schemas, lake readers, CSV scans, table sinks and
the shared folder jobs write to."""
