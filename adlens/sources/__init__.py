"""Readers and writers: the raw log, side tables, stored responses, sinks and the profile store."""
