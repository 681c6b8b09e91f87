"""Readers and decoders: topic records, typed click files, series and requests."""
