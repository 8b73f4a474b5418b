"""Structured Streaming jobs that incrementally update the stored tables as files arrive.

A correction can arrive more than a year after its game, so no watermark could safely evict a key.
These jobs therefore use the stored tables as their state and apply each micro-batch idempotently.
Jobs that share a staging table must run sequentially.
"""
