"""Readers and decoders for the raw inputs of the traffic feeds."""
