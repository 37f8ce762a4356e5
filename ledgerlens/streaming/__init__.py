"""Structured Streaming jobs that keep ledger tables and reports current as records arrive.

Every job reads a folder of arriving files with a declared schema, keeps
its progress in a checkpoint, and writes through ``foreachBatch`` with
writes that are idempotent per batch, so a batch replayed after a restart
changes nothing.

Each ``run`` consumes what has arrived and returns the stored result; with
``available_now=False`` it keeps running and returns the streaming query,
whose stored result is read once the caller stops it.
"""
