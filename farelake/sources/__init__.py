"""Data sources and sinks: folders, lake layers, keyed tables and topics."""
