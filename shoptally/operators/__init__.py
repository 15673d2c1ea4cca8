"""Batch operators over events, the changelog and the emitter log."""
