"""Incremental jobs built on Structured Streaming.

Each run ingests the files that have landed since the previous run, updates the stored tables and stops. Pass the same
``output_dir`` every time: it holds the tables and the stream's checkpoint. None of the jobs sets a watermark, since
late-arriving corrections must always be applied, and all of them process batches idempotently.
"""
