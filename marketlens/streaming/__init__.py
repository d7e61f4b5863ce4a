"""Structured Streaming jobs over landed feeds and ledgers.

Each job reads a landing folder as a file stream, keeps its state in a
checkpoint, and writes one delta folder per micro-batch keyed by the batch id.
A replayed batch overwrites its own folder with the same rows, so a restart
neither loses nor double-counts input. Readers merge the delta folders, newest
batch first.
"""
